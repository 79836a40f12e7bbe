-- uses: response_elements
SELECT payload_id, place AS entry_pos, kind, TRY_CAST(regexp_extract(origin, '^\d{1,9}$') AS INT) AS source_rank,
    element ->> if(kind = 'vlans', '$.vlanId', '$.id') AS entry_id,
    element ->> CASE kind WHEN 'vlans' THEN '$.number' WHEN 'devices' THEN '$.hostname' WHEN 'tags' THEN '$.type'
        ELSE '$.name' END AS label,
    if(kind = 'vlans', element ->> '$.domainId', NULL) AS domain_id
FROM response_elements
WHERE kind IN ('sections', 'vlans', 'vrfs', 'l2domains', 'devices', 'tags')
