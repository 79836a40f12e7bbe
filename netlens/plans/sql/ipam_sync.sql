-- uses: ipam_cidr_entries
WITH fresh AS (
    SELECT * FROM ipam_cidr_entries WHERE NOT excluded QUALIFY row_number() OVER (PARTITION BY cidr ORDER BY kind) = 1
), saved AS (
    SELECT * FROM subnet_lookup QUALIFY row_number() OVER (PARTITION BY cidr ORDER BY row_no DESC) = 1
)
SELECT cidr, coalesce(fresh.name, saved.name) AS name,
    CASE WHEN kind = 'address' THEN fresh.description WHEN row_no IS NULL THEN '' ELSE saved.description END AS description,
    if(row_no IS NULL, '', privacy) AS privacy, if(row_no IS NULL, '', site) AS site,
    CASE WHEN kind IS NULL THEN 'kept' WHEN row_no IS NULL THEN 'added'
        WHEN fresh.name IS DISTINCT FROM saved.name THEN 'modified'
        WHEN kind = 'address' AND fresh.description IS DISTINCT FROM saved.description THEN 'modified'
        ELSE 'unchanged' END AS outcome
FROM fresh FULL JOIN saved USING (cidr)
