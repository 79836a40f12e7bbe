-- uses: log_events
WITH kept AS (
    SELECT *, CASE WHEN event_type = 'alert' THEN event -> '$.alert' END AS alert,
        list_transform([event ->> '$.src_ip', event ->> '$.dest_ip'], lambda ip: CASE WHEN regexp_full_match(ip,
            '(25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)(\.(25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)){3}') THEN ip END) AS ips,
        [TRY_CAST(event ->> '$.src_port' AS INT), TRY_CAST(event ->> '$.dest_port' AS INT)] AS ports,
        CASE WHEN coalesce(ports[1], 0) >= coalesce(ports[2], 0) THEN 1 ELSE 2 END AS client
    FROM log_events
    WHERE reason IS NULL
)
SELECT line_no, sensor, event_us // 1000 AS timestamp_ms,
    TRY_CAST(regexp_extract(json_extract(event, '$.flow_id'), '^-?\d+$') AS BIGINT) AS flow_id,
    event ->> '$.in_iface' AS in_iface, event_type,
    ips[1] AS src_ip, ports[1] AS src_port, ips[2] AS dest_ip, ports[2] AS dest_port,
    ips[client] AS client_ip, ports[client] AS client_port,
    ips[3 - client] AS server_ip, ports[3 - client] AS server_port,
    event ->> '$.proto' AS proto, alert ->> '$.action' AS alert_action,
    TRY_CAST(regexp_extract(json_extract(alert, '$.gid'), '^-?\d+$') AS INT) AS alert_gid,
    TRY_CAST(regexp_extract(json_extract(alert, '$.signature_id'), '^-?\d+$') AS INT) AS alert_signature_id,
    TRY_CAST(regexp_extract(json_extract(alert, '$.rev'), '^-?\d+$') AS INT) AS alert_rev,
    if(event_type = 'alert', alert ->> '$.signature', event ->> '$.anomaly.event') AS event_signature,
    if(event_type = 'alert', alert ->> '$.category', event ->> '$.anomaly.type') AS event_category,
    TRY_CAST(regexp_extract(json_extract(alert, '$.severity'), '^-?\d+$') AS INT) AS alert_severity, event ->> '$.app_proto' AS app_proto
FROM kept
