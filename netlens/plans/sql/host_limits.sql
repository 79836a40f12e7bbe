SELECT cells[1] AS host_ip, TRY_CAST(regexp_extract(cells[2], '^\d{1,9}$') AS BIGINT) AS warn,
    TRY_CAST(regexp_extract(cells[3], '^\d{1,9}$') AS BIGINT) AS high
FROM lookup_rows
WHERE lookup_name = 'thresholds'
QUALIFY row_number() OVER (PARTITION BY cells[1] ORDER BY row_no DESC) = 1
