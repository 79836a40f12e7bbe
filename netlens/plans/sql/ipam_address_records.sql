-- uses: subnets_by_id, ipam_export_read
WITH names AS (
    SELECT source_rank AS rank, kind, entry_id, label FROM ipam_export_read
    WHERE entry_id <> ''
    QUALIFY row_number() OVER (PARTITION BY source_rank, kind, entry_id ORDER BY payload_id DESC, entry_pos DESC) = 1
)
SELECT a.pos, epoch_ms(TIMESTAMP '2025-03-10 01:00') AS timestamp_ms, ip, hostname, a.description, mac, owner,
    concat(subnet, '/', mask) AS subnet, s.description AS subnet_description,
    coalesce(section.label, '') AS section, vlan.label AS vlan, coalesce(device.label, '') AS device,
    CASE coalesce(state, '1') WHEN '1' THEN 'Active' WHEN '2' THEN 'Reserved' WHEN '3' THEN 'DHCP'
        ELSE 'Unknown' END AS state,
    coalesce(tag.label, '') AS tag, note,
    CASE WHEN strftime(TRY_CAST(last_seen AS TIMESTAMP), '%Y-%m-%d %H:%M:%S') = last_seen
        THEN epoch_ms(TRY_CAST(last_seen AS TIMESTAMP)) END AS last_seen_ms
FROM ipam_addresses a
JOIN subnets_by_id s ON s.source_rank = a.source_rank AND s.id = a.subnet_id
LEFT JOIN names section ON section.rank = a.source_rank AND section.kind = 'sections' AND section.entry_id = section_id
LEFT JOIN names vlan ON vlan.rank = a.source_rank AND vlan.kind = 'vlans' AND vlan.entry_id = vlan_id
LEFT JOIN names device ON device.rank = a.source_rank AND device.kind = 'devices' AND device.entry_id = a.device_id
LEFT JOIN names tag ON tag.rank = a.source_rank AND tag.kind = 'tags' AND tag.entry_id = tag_id
WHERE a.state IS DISTINCT FROM '0'
