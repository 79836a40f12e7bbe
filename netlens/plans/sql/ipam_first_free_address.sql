-- uses: subnet_occupancy
SELECT pos, cidr, printf('%d.%d.%d.%d', free >> 24, (free >> 16) % 256, (free >> 8) % 256, free % 256) AS first_free
FROM (
    SELECT *, [n FOR n IN generate_series(low, least(high, low + len(in_use))) IF n NOT IN in_use][1] AS free
    FROM subnet_occupancy
)
