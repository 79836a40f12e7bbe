-- uses: utc_flows, monitored_ips, ip_privacy
SELECT host_ip, time_bucket(INTERVAL 30 MINUTE, ts) + INTERVAL 30 MINUTE AS window_end,
    count(DISTINCT ip) FILTER (outbound AND privacy = 'Private') AS private_from,
    count(DISTINCT ip) FILTER (outbound AND privacy = 'Public') AS public_from,
    count(DISTINCT ip) FILTER (NOT outbound AND privacy = 'Private') AS private_to,
    count(DISTINCT ip) FILTER (NOT outbound AND privacy = 'Public') AS public_to
FROM (
    SELECT ts, client_ip AS host_ip, server_ip AS peer, true AS outbound FROM utc_flows
    UNION ALL
    SELECT ts, server_ip, client_ip, false FROM utc_flows
)
JOIN monitored_ips USING (host_ip)
LEFT JOIN ip_privacy ON ip = peer
GROUP BY ALL
