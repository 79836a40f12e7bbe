-- One row for each element of each successful saved response.
-- uses: json_payloads
SELECT payload_id, kind, origin, (generate_subscripts(listed, 1) - 1)::INT AS place, unnest(listed) AS element
FROM (
    SELECT *, CASE WHEN kind IN ('host_response', 'history_response') THEN body -> '$.result[*]'
        WHEN (body -> '$.success')::TEXT = 'true' THEN body -> '$.data[*]' END AS listed
    FROM json_payloads
)
