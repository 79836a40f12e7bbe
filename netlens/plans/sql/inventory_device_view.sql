-- uses: device_saved_fields
WITH recent AS (
    SELECT d.*, CASE WHEN regexp_full_match(ip, '(25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)(\.(25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)){3}')
        THEN split(ip, '.')::INT[] END AS octets
    FROM device_saved_fields d JOIN saved_payloads USING (payload_id)
    WHERE received_at >= TIMESTAMPTZ '2025-03-10 00:45:00Z' AND received_at < TIMESTAMPTZ '2025-03-10 01:00:00Z'
        AND icmp_url IS NOT NULL
)
SELECT row_number() OVER (ORDER BY octets NULLS LAST, ip, payload_id)::INT AS position,
    payload_id, ip, hostname, host_type, host_group, icmp_url, graph_url, os, serial_no, notes, status
FROM recent
QUALIFY position <= 1000
