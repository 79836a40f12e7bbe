-- uses: inventory_by_ip
SELECT flow_id, client_ip, server_ip, c.hostname AS client_hostname, c.host_group AS client_group,
    s.hostname AS server_hostname, s.host_group AS server_group
FROM flows LEFT JOIN inventory_by_ip c ON c.ip = client_ip LEFT JOIN inventory_by_ip s ON s.ip = server_ip
