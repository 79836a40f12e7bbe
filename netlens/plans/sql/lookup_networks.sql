-- The valid entries of the host and subnet lookup with their first and last address as numbers.
WITH parsed AS (
    SELECT *, TRY_CAST(regexp_split_to_array(cidr, '[./]') AS BIGINT[]) AS part
    FROM subnet_lookup
    WHERE regexp_full_match(cidr,
        '(25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)(\.(25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)){3}/(3[0-2]|[12]?\d)')
)
SELECT * EXCLUDE (part), part[5] AS len, pow(2, 32 - len)::BIGINT AS size,
    (((part[1] * 256 + part[2]) * 256 + part[3]) * 256 + part[4]) // size * size AS low, low + size - 1 AS high,
    printf('%d.%d.%d.%d/%d', low >> 24, (low >> 16) % 256, (low >> 8) % 256, low % 256, len) AS network
FROM parsed
