-- uses: check_result_values, host_limits
WITH latest AS (
    SELECT * FROM check_result_values
    WHERE kind = 'check_alerts'
    QUALIFY rank() OVER (PARTITION BY host_ip ORDER BY received_at DESC, payload_id DESC) = 1
)
SELECT host_ip, item, CASE
    WHEN item = 'value' AND number_value > coalesce(high, 5) THEN 'HIGH'
    WHEN item = 'value' AND number_value > coalesce(warn, 1) THEN 'WARNING'
    WHEN item = 'severity_critical' AND number_value >= 1 THEN 'DISASTER'
    WHEN item = 'severity_high' AND number_value >= 1 THEN 'HIGH' END AS priority, number_value, received_at
FROM latest LEFT JOIN host_limits USING (host_ip)
WHERE priority IS NOT NULL
