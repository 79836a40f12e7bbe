-- uses: json_payloads
SELECT payload_id, body ->> '$.id' AS message_id, coalesce(body ->> '$.name', 'Alert') AS title,
    coalesce(body ->> '$.ruleType', 'n/a') AS rule_type,
    coalesce(body ->> '$.timestamp', TRY_CAST((body -> '$.unixTimestamp')::TEXT AS BIGINT)::TEXT) AS time_text,
    coalesce(body ->> '$.severity', '-') AS severity,
    coalesce(body ->> '$.alertFlagThresholdLevel', '-') AS threshold_level,
    coalesce(body ->> '$.clientIp.addressString', '-') AS client_ip,
    coalesce(body ->> '$.serverIp.addressString', '-') AS server_ip,
    coalesce(body ->> '$.mitreTactic', '-') AS mitre_tactic,
    coalesce(body ->> '$.mitreTechnique', '-') AS mitre_technique, coalesce(body ->> '$.mitreId', '-') AS mitre_id
FROM json_payloads
WHERE kind = 'alert_message' AND json_type(body) = 'OBJECT'
