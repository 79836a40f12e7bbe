-- uses: metric_minute_align
WITH sides AS (
    SELECT alert_id, 'client' AS side, alert_name, client_ip AS ip, ts FROM alerts
    UNION
    SELECT alert_id, 'server', alert_name, server_ip, ts FROM alerts
)
SELECT alert_id, side, alert_name, m.* EXCLUDE (timestamp_ms)
FROM sides JOIN metric_minute_align m ON m.ip = sides.ip AND timestamp_ms // 60000 = epoch_us(ts) // 60000000
