WITH offered AS (
    SELECT 'address' AS kind, ip || '/32' AS cidr, coalesce(hostname, '') AS name,
        coalesce(description, '') AS description, source_rank, pos
    FROM ipam_addresses a
    WHERE subnet_id <> '' AND EXISTS (FROM ipam_subnets WHERE source_rank = a.source_rank AND id = a.subnet_id)
        AND state IS DISTINCT FROM '0' AND ip <> '' AND ip NOT LIKE '%:%' AND description IS DISTINCT FROM 'DHCP range'
    UNION ALL
    SELECT 'subnet', subnet || '/' || mask, coalesce(description, ''), coalesce(description, ''), source_rank, pos
    FROM ipam_subnets
    WHERE subnet <> '' AND mask <> '' AND subnet NOT LIKE '%:%'
)
SELECT *, description LIKE 'temp%' OR description LIKE 'retired%' AS excluded
FROM offered
QUALIFY row_number() OVER (PARTITION BY kind, cidr ORDER BY source_rank, pos) = 1 AND description <> 'DHCP range'
