WITH claims AS (
    SELECT ip, source_rank, coalesce(hostname, '') AS hostname, coalesce(description, '') AS description
    FROM ipam_addresses
    WHERE ip <> ''
    QUALIFY row_number() OVER (PARTITION BY ip, source_rank ORDER BY pos) = 1
)
SELECT ip, count(*) AS sources, min(source_rank) AS first_rank, first(hostname ORDER BY source_rank) AS first_hostname,
    list(DISTINCT hostname ORDER BY hostname) AS hostnames
FROM claims
GROUP BY ip
HAVING count(DISTINCT (hostname, description)) > 1
