-- uses: log_events
SELECT line_no, sensor, reason, line FROM log_events WHERE reason IS NOT NULL
