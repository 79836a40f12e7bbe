-- uses: response_elements
SELECT payload_id, place AS host_pos, element ->> '$.hostid' AS hostid, element ->> '$.host' AS host,
    element ->> '$.name' AS name, element ->> '$.status' AS status,
    json_type(element, '$.inventory') IS NOT DISTINCT FROM 'OBJECT' AS has_inventory,
    element ->> '$.inventory.name' AS inventory_name,
    list_transform(json_extract(element, '$.interfaces[*]'), lambda i: i ->> '$.ip') AS interface_ips,
    list_transform(json_extract(element, '$.hostgroups[*]'), lambda g: g ->> '$.name') AS group_names
FROM response_elements
WHERE kind = 'host_response'
