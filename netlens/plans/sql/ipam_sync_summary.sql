-- uses: ipam_sync
WITH fates AS (
    SELECT source_rank, kind, CASE WHEN excluded THEN 'excluded'
        WHEN kind = 'subnet' AND cidr IN (SELECT cidr FROM ipam_cidr_entries WHERE kind = 'address' AND NOT excluded)
        THEN 'shadowed' ELSE outcome END AS fate
    FROM ipam_cidr_entries LEFT JOIN ipam_sync USING (cidr)
)
SELECT source_rank, kind, count(*) FILTER (fate = 'added') AS added, count(*) FILTER (fate = 'modified') AS modified,
    count(*) FILTER (fate = 'unchanged') AS unchanged, count(*) FILTER (fate = 'excluded') AS excluded,
    count(*) FILTER (fate = 'shadowed') AS shadowed
FROM fates
GROUP BY ALL
