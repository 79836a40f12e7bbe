-- uses: profiled_flows, ip_privacy, application_names
SELECT server_ip, server_port, protocol, app_name, count(*) AS flow_rows, count(DISTINCT ip) AS client_count,
    count(DISTINCT ip) FILTER (privacy = 'Public') AS public_clients, max(ts) AS last_ts
FROM profiled_flows
LEFT JOIN ip_privacy ON ip = client_ip
LEFT JOIN application_names ON app_ip = server_ip AND app_port = server_port::TEXT
WHERE server_ip <> '' AND len(profile_names) = 0
GROUP BY ALL
