-- uses: collector_rows
SELECT * EXCLUDE (kind)
    REPLACE (timestamp_ms - max(timestamp_ms) OVER () + epoch_ms(TIMESTAMP '2025-03-10 01:00') AS timestamp_ms)
FROM collector_rows
WHERE kind = 'metric_rows'
