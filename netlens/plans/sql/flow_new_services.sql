-- uses: utc_flows, application_names
SELECT server_ip, server_port, min(ts) AS first_ts, count(*) AS flow_rows,
    count(DISTINCT nullif(client_ip, '')) AS client_count, coalesce(nullif(min(app_name), ''), 'not defined') AS app_name
FROM utc_flows LEFT JOIN application_names ON app_ip = server_ip AND app_port = server_port::TEXT
WHERE ts < TIMESTAMP '2025-03-10 01:00' AND server_ip <> '' AND server_port < 49152
GROUP BY server_ip, server_port
HAVING first_ts >= TIMESTAMP '2025-03-09 01:00'
