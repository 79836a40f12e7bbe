-- uses: host_alerts
SELECT host_ip, window_end, alert_name, count(*) AS total, count(*) FILTER (server_ip = host_ip) AS as_server,
    count(*) FILTER (lower(seen) = 'true') AS acknowledged,
    count(*) FILTER (lower(false_positive) = 'true') AS false_positives,
    format('Total: {}, Acknowledged: {}, False Positive: {}', total, acknowledged, false_positives) AS message
FROM host_alerts
WHERE alert_name IN ('Only SYN Client TCP Flag', 'Initial connections from Public IPs', 'Horizontal Scan',
    'Vertical Scan', 'High Server Network Latency', 'High Client Network Latency')
GROUP BY host_ip, window_end, alert_name
