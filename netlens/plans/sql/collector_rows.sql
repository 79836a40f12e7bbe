-- The accepted rows of the other collector's files and batches.
-- uses: json_payloads
WITH bodies AS (
    SELECT payload_id, kind,
        ['timestamp', 'ip', 'hostname', 'response_time', 'cpu_load', 'memory_usage', 'packet_loss'] AS wanted,
        if(kind = 'metric_rows', wanted, body ->> '$.columns[*]') AS present,
        if(kind = 'metric_rows', body -> '$[*]', body -> '$.rows[*]') AS listed
    FROM json_payloads
    WHERE kind IN ('metric_rows', 'metric_batch')
), arranged AS (
    SELECT *, list_transform(wanted, lambda name: given[list_position(present, name)]) AS cell,
        list_transform(cell, lambda c: TRY_CAST(c::TEXT AS DOUBLE)) AS number
    FROM (
        SELECT * EXCLUDE (listed), generate_subscripts(listed, 1) - 1 AS row_pos, unnest(listed) -> '$[*]' AS given
        FROM bodies
    )
    WHERE kind = 'metric_batch' OR len(given) = 7
)
SELECT kind, payload_id, row_pos::INT AS row_pos, TRY_CAST(cell[1] AS BIGINT) AS timestamp_ms,
    CASE WHEN regexp_full_match(cell[2] ->> '$',
        '(25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)(\.(25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)){3}') THEN cell[2] ->> '$' END AS ip,
    cell[3] ->> '$' AS hostname,
    number[4] AS response_time, number[5] AS cpu_load, number[6] AS memory_usage, number[7] AS packet_loss
FROM arranged
WHERE json_type(cell[1]) LIKE '%BIGINT'
