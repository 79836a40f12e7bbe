-- uses: utc_flows, utc_alerts, ids_ingest, host_triggers
WITH records AS (
    SELECT 'flow' AS source, flow_id AS record_id, ts, client_ip, server_ip, server_port, protocol AS label FROM utc_flows
    UNION
    SELECT 'alert', alert_id, ts, client_ip, server_ip, NULL, alert_name FROM utc_alerts
    UNION
    SELECT 'ids', line_no, epoch_ms(timestamp_ms), client_ip, server_ip, server_port, event_signature FROM ids_ingest
)
SELECT host_ip, source, record_id, ts,
    CASE WHEN client_ip = server_ip THEN 'both' WHEN client_ip = host_ip THEN 'client' ELSE 'server' END AS side,
    CASE WHEN client_ip = host_ip THEN server_ip ELSE client_ip END AS peer_ip, server_port, label
FROM (SELECT DISTINCT host_ip FROM host_triggers) JOIN records ON host_ip IN (client_ip, server_ip)
WHERE ts >= TIMESTAMP '2025-03-09 01:00:00' AND ts < TIMESTAMP '2025-03-10 01:00:00'
