-- uses: log_events
WITH runs AS (
    SELECT sensor, log_file,
        greatest(0, (SELECT max(event_us) FROM log_events e WHERE e.sensor = f.sensor AND e.log_file < f.log_file)) AS mark
    FROM (SELECT DISTINCT sensor, log_file FROM ids_log) f
)
SELECT sensor, log_file,
    count(*) FILTER (reason IS NULL AND event_us > mark) AS processed,
    count(*) FILTER (reason NOT IN ('not_object', 'bad_timestamp', 'bad_port')
        OR reason IS NULL AND event_us <= mark) AS skipped,
    count(*) FILTER (reason IN ('not_object', 'bad_timestamp', 'bad_port')) AS invalid,
    count(*) FILTER (reason IS NULL AND event_us <= mark) AS late,
    make_timestamp(mark) AS mark_before, make_timestamp(greatest(mark, max(event_us))) AS mark_after
FROM runs LEFT JOIN log_events USING (sensor, log_file)
GROUP BY sensor, log_file, mark
