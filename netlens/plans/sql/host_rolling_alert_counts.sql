-- uses: polled_alerts
SELECT host_ip, alert_name, poll_time, count(*) AS alert_count FROM polled_alerts GROUP BY ALL
