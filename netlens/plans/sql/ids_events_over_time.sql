-- uses: last_day_events
SELECT *, row_number() OVER (ORDER BY bucket_start DESC, event_type)::INT AS position
FROM (
    SELECT epoch_ms(timestamp_ms // 1800000 * 1800000) AS bucket_start, event_type, count(*) AS events
    FROM last_day_events
    GROUP BY ALL
)
