-- uses: address_networks
SELECT ip, if(n.privacy = 'Private', 'Private', 'Public') AS privacy, cidr
FROM flow_addresses LEFT JOIN (FROM address_networks WHERE privacy <> '') n USING (ip)
QUALIFY row_number() OVER (PARTITION BY ip ORDER BY len DESC, row_no DESC) = 1
