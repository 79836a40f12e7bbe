-- uses: utc_flows
SELECT *, row_number() OVER (ORDER BY ts DESC, flow_id) - 1 AS row_pos
FROM (SELECT DISTINCT * FROM utc_flows)
QUALIFY row_pos < 50000
