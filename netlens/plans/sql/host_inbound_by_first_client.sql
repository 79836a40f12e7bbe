-- uses: utc_flows, monitored_ips, ip_privacy
SELECT host_ip, time_bucket(INTERVAL 30 MINUTE, ts) + INTERVAL 30 MINUTE AS window_end,
    first(ip ORDER BY ts, flow_id) AS first_client,
    if(first(privacy ORDER BY ts, flow_id) = 'Private', count(DISTINCT ip), 0) AS private_to,
    if(first(privacy ORDER BY ts, flow_id) = 'Public', count(DISTINCT ip), 0) AS public_to
FROM utc_flows JOIN monitored_ips ON host_ip = server_ip JOIN ip_privacy ON ip = client_ip
GROUP BY ALL
