-- Every flow with the profiles that match it, found by testing each conversation against each profile.
-- uses: utc_flows, flow_addresses
WITH rules AS (
    SELECT cells[1] AS name, [coalesce(cells[place], '') FOR place IN [2, 3, 4, 5, 6]] AS asks,
        list_transform(asks[1:2], lambda cidr: CASE WHEN regexp_full_match(cidr,
            '(25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)(\.(25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)){3}/(3[0-2]|[12]?\d)')
            THEN regexp_split_to_array(cidr, '[./]')::BIGINT[] END) AS parts,
        [((p[1] * 256 + p[2]) * 256 + p[3]) * 256 + p[4] FOR p IN parts] AS nets, [32 - p[5] FOR p IN parts] AS bits,
        [TRY_CAST(regexp_extract(port, '^\d{1,9}$') AS INT) FOR port IN asks[3:4]] AS ports
    FROM lookup_rows
    WHERE lookup_name = 'profiles' AND cells[1] <> ''
), matches AS (
    SELECT [client_ip, server_ip, server_port::TEXT, protocol] AS conversation,
        list(DISTINCT name ORDER BY name) AS names,
        list(DISTINCT name ORDER BY name) FILTER (NOT list_contains(asks, '')) AS strict
    FROM (SELECT DISTINCT client_ip, server_ip, server_port, protocol FROM flows)
    LEFT JOIN flow_addresses c ON c.ip = client_ip
    LEFT JOIN flow_addresses s ON s.ip = server_ip
    JOIN rules ON (asks[1] = '' OR c.number >> bits[1] = nets[1] >> bits[1])
        AND (asks[2] = '' OR s.number >> bits[2] = nets[2] >> bits[2])
        AND (asks[3] = '' OR server_port >= ports[1]) AND (asks[4] = '' OR server_port <= ports[2])
        AND (asks[5] = '' OR protocol = asks[5])
    GROUP BY ALL
)
SELECT utc_flows.*, coalesce(names, []) AS profile_names, coalesce(strict, []) AS strict_names
FROM utc_flows LEFT JOIN matches ON conversation IS NOT DISTINCT FROM [client_ip, server_ip, server_port::TEXT, protocol]
