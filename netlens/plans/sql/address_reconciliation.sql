-- uses: utc_flows, host_interfaces
SELECT ip, count(DISTINCT source_rank) AS ipam_sources, count(DISTINCT hostid) AS monitor_hosts,
    count(ts) AS flow_rows, max(ts) AS last_flow
FROM (
    SELECT ip, source_rank FROM ipam_addresses
    UNION ALL BY NAME SELECT ip, hostid FROM host_interfaces
    UNION ALL BY NAME SELECT unnest(list_distinct([client_ip, server_ip])) AS ip, ts FROM utc_flows
)
WHERE regexp_full_match(ip, '(25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)(\.(25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)){3}')
GROUP BY ip
