-- uses: utc_flows
SELECT range_name, range_start, range_end, count(flow_id) AS flow_rows,
    count(DISTINCT nullif(client_ip, '')) AS client_count, count(DISTINCT nullif(server_ip, '')) AS server_count
FROM (VALUES
    ('last_15m', TIMESTAMP '2025-03-10 00:45', TIMESTAMP '2025-03-10 01:00'),
    ('last_60m', TIMESTAMP '2025-03-10 00:00', TIMESTAMP '2025-03-10 01:00'),
    ('last_7d', TIMESTAMP '2025-03-03 01:00', TIMESTAMP '2025-03-10 01:00'),
    ('rounded', TIMESTAMP '2025-03-08 10:00', TIMESTAMP '2025-03-09 11:00')
) ranges(range_name, range_start, range_end)
LEFT JOIN utc_flows ON ts >= range_start AND ts < range_end
GROUP BY ALL
