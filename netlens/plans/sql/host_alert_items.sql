-- uses: host_alert_counts, host_severity_summary
WITH polled AS (
    SELECT host_ip, TIMESTAMP '2025-03-10 01:00' AS window_end FROM monitored_ips
), watched AS (
    SELECT *, unnest(['Only SYN Client TCP Flag', 'Initial connections from Public IPs', 'Horizontal Scan',
        'Vertical Scan', 'High Server Network Latency', 'High Client Network Latency']) AS alert_name
    FROM polled
)
SELECT host_ip, unnest([alert_name, alert_name || ' (detail)']) AS item, unnest([coalesce(total, 0), NULL]) AS value,
    unnest([NULL, coalesce(message, 'Total: 0, Acknowledged: 0, False Positive: 0')]) AS message
FROM watched LEFT JOIN host_alert_counts USING (host_ip, window_end, alert_name)
UNION ALL
SELECT host_ip,
    unnest(['alerts (detail)', 'alerts', 'severity_critical', 'severity_high', 'severity_medium', 'severity_low',
        'severity_info']),
    unnest([NULL] || [coalesce(n, 0) FOR n IN
        [total, severity_critical, severity_high, severity_medium, severity_low, severity_info]]),
    unnest([coalesce(message, 'Total: 0 |  | No alerts')])
FROM polled LEFT JOIN host_severity_summary USING (host_ip, window_end)
