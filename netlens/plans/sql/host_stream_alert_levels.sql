-- uses: polled_alerts
SELECT host_ip, poll_time, count(*) AS total, count(*) FILTER (lower(severity) = 'critical') AS critical,
    count(*) FILTER (lower(severity) = 'high') AS high,
    CASE WHEN critical > 0 THEN 'DISASTER' WHEN high > 0 OR total > 5 THEN 'HIGH' WHEN total > 1 THEN 'WARNING'
        ELSE 'OK' END AS priority
FROM polled_alerts
GROUP BY host_ip, poll_time
