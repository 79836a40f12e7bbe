-- uses: json_payloads
WITH responses AS (
    SELECT kind, json_type(body) IS DISTINCT FROM 'OBJECT' AS is_broken,
        CASE WHEN kind LIKE '%response' THEN body -> '$.result'
            WHEN (body -> '$.success')::TEXT = 'true' THEN body -> '$.data' END AS listed
    FROM json_payloads
    WHERE kind IN ('host_response', 'item_response', 'history_response',
        'subnets', 'addresses', 'sections', 'vlans', 'vrfs', 'l2domains', 'devices', 'tags')
)
SELECT kind, count(*) FILTER (json_type(listed) = 'ARRAY') AS succeeded,
    count(*) FILTER (NOT is_broken AND json_type(listed) IS DISTINCT FROM 'ARRAY') AS failed,
    count(*) FILTER (is_broken) AS broken, coalesce(sum(json_array_length(listed)), 0)::BIGINT AS entries
FROM responses
GROUP BY kind
