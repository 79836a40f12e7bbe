-- uses: address_networks
WITH members AS (
    SELECT DISTINCT network, ip FROM address_networks
), as_client AS (
    SELECT network, server_ip FROM flows JOIN members ON ip = client_ip
), as_server AS (
    SELECT network FROM flows JOIN members ON ip = server_ip
), as_both AS (
    SELECT m.network FROM as_client c JOIN members m ON m.network = c.network AND ip = server_ip
)
SELECT network, both_ends AS internal, server_ends - both_ends AS inbound, client_ends - both_ends AS outbound, active_ips
FROM (
    SELECT network, (SELECT count(*) FROM as_both WHERE network = n.network) AS both_ends,
        (SELECT count(*) FROM as_server WHERE network = n.network) AS server_ends,
        (SELECT count(*) FROM as_client WHERE network = n.network) AS client_ends,
        (SELECT count(*) FROM members WHERE network = n.network) AS active_ips
    FROM (SELECT DISTINCT network FROM lookup_networks WHERE len < 32) n
)
