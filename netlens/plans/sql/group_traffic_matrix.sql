-- uses: utc_flows, inventory_by_ip
SELECT ts::DATE AS flow_day, c.host_group AS client_group, s.host_group AS server_group, count(*) AS flow_rows,
    count(DISTINCT nullif(client_ip, '')) AS client_count, count(DISTINCT nullif(server_ip, '')) AS server_count,
    count(DISTINCT server_port) AS port_count
FROM utc_flows LEFT JOIN inventory_by_ip c ON c.ip = client_ip LEFT JOIN inventory_by_ip s ON s.ip = server_ip
GROUP BY ALL
