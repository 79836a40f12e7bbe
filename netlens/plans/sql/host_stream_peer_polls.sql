-- Six polls see a flow. The seventh gets a row too, in which it does not count.
-- uses: utc_flows, monitored_ips, ip_privacy
SELECT host_ip, time_bucket(INTERVAL 5 MINUTE, ts) + to_minutes(ahead) AS poll_time,
    count(DISTINCT ip) FILTER (ahead <= 30 AND outbound AND privacy = 'Private') AS private_from,
    count(DISTINCT ip) FILTER (ahead <= 30 AND outbound AND privacy = 'Public') AS public_from,
    count(DISTINCT ip) FILTER (ahead <= 30 AND NOT outbound AND privacy = 'Private') AS private_to,
    count(DISTINCT ip) FILTER (ahead <= 30 AND NOT outbound AND privacy = 'Public') AS public_to
FROM (
    SELECT ts, client_ip AS host_ip, server_ip AS peer, true AS outbound FROM utc_flows
    UNION ALL
    SELECT ts, server_ip, client_ip, false FROM utc_flows
)
JOIN monitored_ips USING (host_ip)
JOIN ip_privacy ON ip = peer, generate_series(5, 35, 5) AS polls(ahead)
GROUP BY ALL
