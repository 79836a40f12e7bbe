-- uses: last_day_events
SELECT row_number() OVER (ORDER BY count(event_signature) DESC, event_signature)::INT AS position, event_signature,
    first(event_type ORDER BY timestamp_ms, line_no) AS event_type, count(event_signature) AS events
FROM last_day_events
GROUP BY event_signature
QUALIFY position <= 50
