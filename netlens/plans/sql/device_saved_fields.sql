-- uses: json_payloads, inventory_by_ip
WITH sightings AS (
    SELECT payload_id, body ->> '$.ip' AS ip, ip AS client_ip, ip AS server_ip,
        body ->> '$.additional.Hostname' AS device_hostname, body ->> '$.additional.Status' AS device_status
    FROM json_payloads
    WHERE kind = 'device' AND json_type(body) = 'OBJECT'
)
SELECT * FROM sightings LEFT JOIN inventory_by_ip USING (ip)
