-- uses: utc_alerts
WITH once AS (
    SELECT DISTINCT * FROM utc_alerts
)
SELECT seed.alert_id AS seed_id, other.alert_id,
    row_number() OVER (PARTITION BY seed.alert_id ORDER BY other.ts DESC, other.alert_id) - 1 AS list_pos,
    other.ts, other.severity, other.client_ip, other.server_ip
FROM once seed JOIN once other USING (alert_name)
WHERE seed.alert_id % 50 = 0 AND other.ts >= seed.ts - INTERVAL 720 HOUR AND other.ts < seed.ts
    AND (coalesce(seed.client_ip, '') = '' OR seed.client_ip = other.client_ip)
    AND (coalesce(seed.server_ip, '') = '' OR seed.server_ip = other.server_ip)
