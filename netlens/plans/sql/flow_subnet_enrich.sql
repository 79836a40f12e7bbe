-- uses: address_networks
WITH winners AS (
    SELECT * FROM address_networks QUALIFY row_number() OVER (PARTITION BY ip ORDER BY len DESC, row_no DESC) = 1
)
SELECT flow_id, client_ip, server_ip,
    c.cidr AS client_cidr, c.name AS client_name, s.cidr AS server_cidr, s.name AS server_name
FROM flows LEFT JOIN winners c ON c.ip = client_ip LEFT JOIN winners s ON s.ip = server_ip
