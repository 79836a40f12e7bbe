-- uses: utc_alerts
WITH once AS (
    SELECT DISTINCT * FROM utc_alerts
), pairs AS (
    SELECT seed.alert_id, other.ts AS related_ts
    FROM once seed JOIN once other USING (alert_name)
    WHERE other.ts >= seed.ts - INTERVAL 720 HOUR AND other.ts < seed.ts
        AND (coalesce(seed.client_ip, '') = '' OR seed.client_ip = other.client_ip)
        AND (coalesce(seed.server_ip, '') = '' OR seed.server_ip = other.server_ip)
)
SELECT alert_id, count(related_ts) AS related, min(related_ts) AS first_related, max(related_ts) AS last_related
FROM once LEFT JOIN pairs USING (alert_id)
GROUP BY alert_id
