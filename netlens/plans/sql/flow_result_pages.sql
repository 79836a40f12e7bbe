-- uses: utc_flows
SELECT flow_id, ts, (place // 50000)::INT AS page_no, (place % 50000)::INT AS page_pos
FROM (SELECT *, row_number() OVER (ORDER BY ts DESC, flow_id) - 1 AS place FROM (SELECT DISTINCT * FROM utc_flows))
