WITH by_ip AS (
    SELECT * FROM ipam_addresses WHERE ip <> '' AND ip IN (SELECT unnest([client_ip, server_ip]) FROM alerts)
), by_hostname AS (
    SELECT * FROM ipam_addresses WHERE hostname <> '' AND hostname IN (SELECT host FROM mon_hosts)
)
SELECT 'ip' AS search_by, pos, source_rank, ip AS search_key FROM by_ip
UNION ALL SELECT 'hostname', pos, source_rank, hostname FROM by_hostname
UNION ALL SELECT 'mac', pos, source_rank, mac FROM ipam_addresses WHERE mac <> '' AND mac IN (SELECT mac FROM by_ip)
UNION ALL SELECT 'tag', pos, source_rank, tag_id FROM ipam_addresses WHERE tag_id = '3'
UNION ALL SELECT 'cidr', pos, source_rank, subnet || '/' || mask FROM ipam_subnets
    WHERE subnet || '/' || mask IN (SELECT cidr FROM subnet_lookup)
UNION ALL SELECT 'id', pos, source_rank, id FROM ipam_subnets s
    WHERE id <> '' AND EXISTS (FROM by_hostname WHERE source_rank = s.source_rank AND subnet_id = s.id)
