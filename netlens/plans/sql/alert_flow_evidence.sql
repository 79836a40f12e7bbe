-- uses: utc_alerts, utc_flows
WITH asked AS (
    SELECT DISTINCT alert_id, ts AS fired, nullif(client_ip, '') AS client, nullif(server_ip, '') AS server
    FROM utc_alerts
    WHERE client_ip <> '' OR server_ip <> ''
), pairs AS (
    SELECT * FROM asked JOIN utc_flows ON client = client_ip AND server = server_ip
    UNION ALL SELECT * FROM asked JOIN utc_flows ON client = client_ip WHERE server IS NULL
    UNION ALL SELECT * FROM asked JOIN utc_flows ON server = server_ip WHERE client IS NULL
)
SELECT alert_id, count(DISTINCT flow_id) AS flow_count, max(ts) AS last_flow
FROM asked LEFT JOIN (FROM pairs WHERE ts >= fired - INTERVAL 1 HOUR AND ts < fired) USING (alert_id)
GROUP BY alert_id
