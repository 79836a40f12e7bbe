-- uses: subnets_by_id
SELECT a.pos, a.source_rank, ip, section_id, CASE
    WHEN s.pos IS NULL THEN 'no_subnet'
    WHEN section_id IS NULL OR section_id NOT IN ('1', '2', '3') THEN 'not_included'
    WHEN section_id = '3' THEN 'excluded_section'
    WHEN state = '2' THEN 'reserved' WHEN state = '3' THEN 'dhcp' ELSE 'kept' END AS decision
FROM ipam_addresses a LEFT JOIN subnets_by_id s ON s.source_rank = a.source_rank AND s.id = a.subnet_id
