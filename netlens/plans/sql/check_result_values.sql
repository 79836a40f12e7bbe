-- uses: json_payloads
WITH wanted AS (
    SELECT *, unnest(CASE kind
        WHEN 'check_alerts' THEN ['value', 'severity_critical', 'severity_high', 'severity_medium', 'severity_low',
            'severity_info', 'message']
        WHEN 'check_services' THEN ['value', 'message']
        WHEN 'check_connections' THEN ['Private_Connections_From_Node', 'Public_Connections_From_Node',
            'Private_Connections_To_Node', 'Public_Connections_To_Node'] END) AS item
    FROM json_payloads
)
SELECT payload_id, item, kind, origin AS host_ip, make_timestamp(epoch_us(received_at)) AS received_at,
    if(item <> 'message', coalesce(TRY_CAST((body -> ('$.' || item))::TEXT AS DOUBLE), -1), NULL) AS number_value,
    if(item = 'message', coalesce(body ->> '$.message', 'error'), NULL) AS text_value
FROM wanted
