-- uses: ids_ingest
WITH marks AS (
    SELECT sensor, max(event_us) AS mark FROM log_events WHERE log_file < 'ids-20250309-12' GROUP BY sensor
)
SELECT line_no, e.sensor, if(log_file < 'ids-20250309-12', 1, 2) AS run_no, timestamp_ms, e.event_type, event_signature
FROM ids_ingest e
JOIN log_events USING (line_no)
LEFT JOIN marks ON marks.sensor = e.sensor
WHERE run_no = 1 OR event_us > coalesce(mark, 0)
