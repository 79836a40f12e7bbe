-- uses: host_alert_items, host_limits
SELECT host_ip, item, CASE
    WHEN item = 'severity_critical' AND value >= 1 THEN 'DISASTER'
    WHEN item = 'severity_high' AND value >= 1 THEN 'HIGH'
    WHEN item LIKE 'severity%' THEN NULL
    WHEN item NOT LIKE '%Latency' AND value > coalesce(high, 5) THEN 'HIGH'
    WHEN value > coalesce(warn, 1) THEN 'WARNING' END AS priority, value
FROM host_alert_items LEFT JOIN host_limits USING (host_ip)
WHERE priority IS NOT NULL
