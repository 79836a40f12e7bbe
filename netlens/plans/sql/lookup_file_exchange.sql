SELECT unnest(['csv', 'document']) AS file_format, *
FROM (
    SELECT row_number() OVER (ORDER BY row_no) - 1 AS row_pos, cidr, coalesce(name, '') AS name,
        coalesce(description, '') AS description, coalesce(privacy, '') AS privacy, coalesce(site, '') AS site
    FROM subnet_lookup
)
