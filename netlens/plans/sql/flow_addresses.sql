-- Each non-empty address seen in traffic, with its number if it is IPv4.
SELECT ip, CASE WHEN regexp_full_match(ip, '(25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)(\.(25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)){3}')
    THEN list_reduce(split(ip, '.')::BIGINT[], lambda a, b: a * 256 + b) END AS number
FROM (SELECT client_ip AS ip FROM flows UNION SELECT server_ip FROM flows)
WHERE ip <> ''
