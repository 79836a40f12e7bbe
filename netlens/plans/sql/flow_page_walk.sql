-- The cursor reader gets the first two pages of the first load, and then every flow that sorts after them.
-- uses: utc_flows
WITH ordered AS (
    SELECT *, row_number() OVER (ORDER BY ts DESC, flow_id) AS place, (count(*) OVER () + 4) // 5 AS page_size
    FROM (SELECT DISTINCT * FROM utc_flows)
), first_load AS (
    SELECT *, row_number() OVER (ORDER BY place) - 1 AS received FROM ordered WHERE flow_id % 4 <> 0
), early AS (
    SELECT * FROM first_load WHERE received < 2 * page_size
), walks AS (
    SELECT 'offset' AS reader, * FROM first_load
    UNION ALL
    SELECT 'cursor', * FROM early
    UNION ALL
    SELECT 'cursor', *, 2 * page_size + row_number() OVER (ORDER BY place) - 1
    FROM ordered WHERE place > (SELECT coalesce(max(place), 0) FROM early)
)
SELECT reader, flow_id, (received // page_size)::INT AS page_no, received % page_size AS page_pos,
    ts, client_ip, server_ip, server_port, protocol
FROM walks
