-- uses: metric_minute_align, monitored_ip_hosts
WITH grid AS (
    SELECT ip, epoch_ms(slot) AS timestamp_ms, hostname
    FROM monitored_ip_hosts,
        generate_series(TIMESTAMP '2025-03-09 23:45:30', TIMESTAMP '2025-03-10 01:00:30', INTERVAL 1 MINUTE) AS s(slot)
)
SELECT * FROM grid LEFT JOIN metric_minute_align USING (ip, timestamp_ms, hostname)
