SELECT cells[1] AS app_ip, cells[2] AS app_port, cells[3] AS app_name
FROM lookup_rows
WHERE lookup_name = 'apps' AND cells[1] <> ''
QUALIFY row_number() OVER (PARTITION BY cells[1], cells[2] ORDER BY row_no DESC) = 1
