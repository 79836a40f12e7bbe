-- uses: ids_ingest, lookup_networks
WITH placed AS (
    SELECT e.*, n.cidr, n.name
    FROM (SELECT *, list_reduce(split(server_ip, '.')::BIGINT[], lambda a, b: a * 256 + b) AS number FROM ids_ingest) e
    LEFT JOIN (FROM lookup_networks WHERE len < 32) n ON number BETWEEN low AND high
    QUALIFY row_number() OVER (PARTITION BY line_no ORDER BY len DESC, row_no DESC) = 1
)
SELECT cidr, name, count(*) AS events, count(*) FILTER (event_type = 'alert') AS alert_events,
    count(DISTINCT event_signature) AS signatures, count(DISTINCT client_ip) AS client_count,
    max(timestamp_ms) AS last_ms
FROM placed
GROUP BY cidr, name
