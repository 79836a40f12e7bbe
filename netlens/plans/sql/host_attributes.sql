-- The flat attributes of each polled host, both from the host table (is_current) and from the saved export.
-- uses: response_elements
WITH records AS (
    SELECT true AS is_current, to_json(mon_hosts) AS host FROM mon_hosts
    UNION ALL
    SELECT false, element FROM response_elements WHERE kind = 'host_response'
), polled AS (
    SELECT *, host -> '$.interfaces[*]' AS interfaces, host -> '$.hostgroups[*]' AS groups,
        list_filter(interfaces, lambda i: (i ->> '$.type') = '2') AS snmp,
        list_filter(interfaces, lambda i: (i ->> '$.type') = '1') AS icmp
    FROM records
)
SELECT is_current, TRY_CAST(host ->> '$.hostid' AS BIGINT) AS hostid, (snmp || icmp)[1] ->> '$.ip' AS ip,
    coalesce(nullif(host ->> '$.inventory.name', ''), host ->> '$.inventory.hostname', host ->> '$.name') AS hostname,
    if(len(snmp) > 0, 'SNMP', 'ICMP') AS host_type,
    if(len(groups) > 0, array_to_string([coalesce(g ->> '$.name', 'Unknown') FOR g IN groups], ', '), 'N/A') AS host_group,
    coalesce(host ->> '$.inventory.os', '') AS os, coalesce(host ->> '$.inventory.serialno_a', '') AS serial_no,
    coalesce(host ->> '$.inventory.notes', '') AS notes,
    CASE host ->> '$.status' WHEN '0' THEN 'Enabled' WHEN '1' THEN 'Disabled' ELSE 'Unknown' END AS status
FROM polled
WHERE len(snmp || icmp) > 0
