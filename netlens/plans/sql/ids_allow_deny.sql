-- uses: ids_ingest
WITH lists AS (
    SELECT cells[1] AS sensor, cells[2] AS list_name, cells[3] AS rule_key
    FROM lookup_rows WHERE lookup_name = 'ids_lists' AND cells[3] IS NOT NULL
), keyed AS (
    SELECT line_no, sensor, event_type, if(event_type = 'alert', alert_signature_id::TEXT, event_signature) AS rule_key
    FROM ids_ingest
)
SELECT * FROM keyed e
WHERE CASE WHEN EXISTS (FROM lists WHERE sensor = e.sensor AND list_name = e.event_type || '_allow')
    THEN rule_key IN (SELECT rule_key FROM lists WHERE sensor = e.sensor AND list_name = e.event_type || '_allow')
    ELSE rule_key NOT IN (SELECT rule_key FROM lists WHERE sensor = e.sensor AND list_name = e.event_type || '_deny')
    END
