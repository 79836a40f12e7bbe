-- uses: host_alerts
SELECT host_ip, window_end, row_number() OVER (
        PARTITION BY host_ip, window_end ORDER BY count(*) DESC, alert_name NULLS LAST, severity NULLS LAST
    )::INT AS position, alert_name, severity, count(*) AS alert_count
FROM host_alerts
GROUP BY host_ip, window_end, alert_name, severity
QUALIFY position <= 100
