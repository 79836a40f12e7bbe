-- Each valid registered subnet with its usable range and the list of addresses in use, as numbers.
WITH parsed AS (
    SELECT *, subnet || '/' || mask AS cidr, TRY_CAST(regexp_split_to_array(cidr, '[./]') AS BIGINT[]) AS part
    FROM ipam_subnets
    WHERE regexp_full_match(cidr,
        '(25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)(\.(25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)){3}/(3[0-2]|[12]?\d)')
), ranges AS (
    SELECT *, pow(2, 32 - part[5])::BIGINT AS size,
        (((part[1] * 256 + part[2]) * 256 + part[3]) * 256 + part[4]) // size * size AS network,
        network + if(size > 2, 1, 0) AS low, network + size - if(size > 2, 2, 1) AS high
    FROM parsed
), numbers AS (
    SELECT source_rank, subnet_id, list_reduce(TRY_CAST(split(ip, '.') AS BIGINT[]), lambda a, b: a * 256 + b) AS number
    FROM ipam_addresses
    WHERE regexp_full_match(ip, '(25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)(\.(25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)){3}')
)
SELECT pos, cidr, low, high, list_distinct(list(number)) AS in_use
FROM ranges r
LEFT JOIN numbers n ON n.source_rank = r.source_rank AND subnet_id = nullif(id, '') AND number BETWEEN low AND high
GROUP BY ALL
