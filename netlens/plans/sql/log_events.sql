-- Every non-blank log line with its JSON, its event time in microseconds, and why ingest refuses it, if it does.
WITH parsed AS (
    SELECT *, CASE WHEN json_valid(line) THEN line::JSON END AS event
    FROM ids_log
    WHERE regexp_matches(line, '[^ \t\r\n]')
), fields AS (
    SELECT *, event ->> '$.event_type' AS event_type, event ->> '$.timestamp' AS written,
        regexp_extract(
            event ->> '$.timestamp',
            '^(\d{4}-\d\d-\d\dT(?:[01]\d|2[0-3]):\d\d:\d\d(?:\.\d{1,6})?)(?:Z|([+-])(\d\d):?([0-5]\d))?$',
            ['clock', 'sign', 'hours', 'minutes']) AS part
    FROM parsed
), timed AS (
    SELECT *, CASE WHEN event_type <> '' THEN
        epoch_us(TRY_CAST(part.clock AS TIMESTAMP)) - CASE part.sign WHEN '-' THEN -60000000 ELSE 60000000 END
            * coalesce(TRY_CAST(part.hours AS BIGINT) * 60 + TRY_CAST(part.minutes AS BIGINT), 0) END AS event_us
    FROM fields
)
SELECT line_no, sensor, log_file, line, event, event_type, event_us, CASE
    WHEN event IS NULL THEN 'malformed'
    WHEN json_type(event) <> 'OBJECT' THEN 'not_object'
    WHEN coalesce(event_type, '') = '' OR coalesce(written, '') = '' THEN 'missing_field'
    WHEN event_us IS NULL THEN 'bad_timestamp'
    WHEN event_us <= 0 THEN 'too_old'
    WHEN event_type NOT IN ('alert', 'anomaly') THEN 'other_type'
    WHEN event_type = 'alert' AND coalesce(json_type(event, '$.alert.signature_id'), '') NOT LIKE '%BIGINT'
        OR event_type = 'anomaly' AND (event ->> '$.anomaly.event') IS NULL THEN 'missing_key'
    WHEN json_type(event, '$.src_port') NOT IN ('BIGINT', 'UBIGINT', 'NULL')
        OR json_type(event, '$.dest_port') NOT IN ('BIGINT', 'UBIGINT', 'NULL') THEN 'bad_port'
    END AS reason
FROM timed
