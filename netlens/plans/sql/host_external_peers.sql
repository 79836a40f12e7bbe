-- uses: utc_flows, monitored_ips, ip_privacy
SELECT host_ip, poll_time, count(DISTINCT ip) AS external_ips
FROM (
    SELECT host_ip, ip, time_bucket(INTERVAL 5 MINUTE, ts) + to_minutes(unnest(generate_series(5, 60, 5))) AS poll_time
    FROM utc_flows JOIN monitored_ips ON host_ip = server_ip JOIN ip_privacy ON ip = client_ip
    WHERE privacy = 'Public'
)
GROUP BY ALL
