-- uses: host_attributes
SELECT hostid, ip, hostname, host_type, host_group,
    coalesce('https://mon.example/history?itemids=' || (
        SELECT string_agg(itemid, ',' ORDER BY itemid) FROM mon_items
        WHERE hostid = h.hostid AND contains(name, 'ICMP response time')), 'No ICMP Items') AS icmp_url,
    CASE WHEN EXISTS (FROM mon_items WHERE hostid = h.hostid AND NOT contains(name, 'ICMP'))
        THEN 'https://mon.example/charts?hostid=' || hostid ELSE 'No Other Items' END AS graph_url,
    os, serial_no, notes, status
FROM host_attributes h
WHERE is_current
