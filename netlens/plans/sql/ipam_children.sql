-- uses: ipam_export_read
WITH links AS (
    SELECT source_rank, unnest(['sections', 'vlans', 'vrfs', 'devices']) AS parent_kind,
        unnest([section_id, vlan_id, vrf_id, device_id]) AS parent_id, 'subnets' AS child_kind, id AS child_id
    FROM ipam_subnets
    UNION ALL
    SELECT source_rank, unnest(['subnets', 'devices']), unnest([subnet_id, device_id]), 'addresses', id FROM ipam_addresses
    UNION ALL
    SELECT source_rank, 'l2domains', domain_id, 'vlans', entry_id FROM ipam_export_read WHERE kind = 'vlans'
), parents AS (
    SELECT source_rank, kind AS parent_kind, entry_id AS parent_id FROM ipam_export_read
    UNION ALL
    SELECT source_rank, 'subnets', id FROM ipam_subnets
)
SELECT DISTINCT links.* FROM links JOIN parents USING (source_rank, parent_kind, parent_id)
WHERE parent_id <> '' AND child_id <> ''
