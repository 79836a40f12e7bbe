-- uses: utc_flows, monitored_ips, application_names
WITH served AS (
    SELECT server_ip, server_port FROM utc_flows
    WHERE ts >= TIMESTAMP '2025-03-03 01:00' AND ts < TIMESTAMP '2025-03-10 01:00' AND server_port < 49152
    GROUP BY server_ip, server_port
    QUALIFY row_number() OVER (PARTITION BY server_ip ORDER BY server_port) <= 1000
)
SELECT host_ip, count(server_port) AS services, coalesce(
    string_agg(server_port || ' (' || coalesce(nullif(app_name, ''), 'not defined') || ')', ', ' ORDER BY server_port),
    'No active services found') AS message
FROM monitored_ips
LEFT JOIN served ON server_ip = host_ip
LEFT JOIN application_names ON app_ip = server_ip AND app_port = server_port::TEXT
GROUP BY host_ip
