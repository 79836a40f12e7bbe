-- uses: utc_alerts, incident_sync
WITH once AS (
    SELECT DISTINCT * FROM utc_alerts
), seeds AS (
    SELECT * FROM incident_sync JOIN once USING (alert_id) WHERE action = 'open'
)
SELECT issue_key, other.alert_id,
    row_number() OVER (PARTITION BY issue_key ORDER BY other.ts DESC, other.alert_id) - 1 AS list_pos,
    other.ts, other.severity, other.client_ip, other.server_ip
FROM seeds seed JOIN once other USING (alert_name)
WHERE other.ts >= TIMESTAMP '2025-02-08' AND other.ts < TIMESTAMP '2025-03-11'
    AND (coalesce(seed.client_ip, '') = '' OR seed.client_ip = other.client_ip)
    AND (coalesce(seed.server_ip, '') = '' OR seed.server_ip = other.server_ip)
