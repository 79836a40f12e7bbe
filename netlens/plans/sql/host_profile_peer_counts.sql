-- uses: profiled_flows, monitored_ips, ip_privacy
SELECT host_ip, date_trunc('hour', ts) + INTERVAL 1 HOUR AS window_end,
    count(DISTINCT c.ip) FILTER (allowed AND c.privacy = 'Public') AS matched_client_public,
    count(DISTINCT c.ip) FILTER (allowed AND c.privacy = 'Private') AS matched_client_private,
    count(DISTINCT s.ip) FILTER (allowed AND s.privacy = 'Public') AS matched_server_public,
    count(DISTINCT s.ip) FILTER (allowed AND s.privacy = 'Private') AS matched_server_private,
    count(DISTINCT c.ip) FILTER (NOT allowed AND c.privacy = 'Public') AS unmatched_client_public,
    count(DISTINCT c.ip) FILTER (NOT allowed AND c.privacy = 'Private') AS unmatched_client_private,
    count(DISTINCT s.ip) FILTER (NOT allowed AND s.privacy = 'Public') AS unmatched_server_public,
    count(DISTINCT s.ip) FILTER (NOT allowed AND s.privacy = 'Private') AS unmatched_server_private
FROM (SELECT *, len(profile_names) > 0 AS allowed FROM profiled_flows)
JOIN monitored_ips ON host_ip = server_ip
JOIN ip_privacy s ON s.ip = server_ip
LEFT JOIN ip_privacy c ON c.ip = client_ip
GROUP BY ALL
