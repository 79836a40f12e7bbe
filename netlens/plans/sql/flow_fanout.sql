-- uses: utc_flows
WITH touches AS (
    SELECT *, time_bucket(INTERVAL 5 MINUTE, ts) AS bucket FROM utc_flows
    WHERE client_ip <> '' AND server_ip <> '' AND server_port IS NOT NULL
), over_servers AS (
    SELECT client_ip, count(DISTINCT server_ip) AS peak_servers, bucket AS peak_servers_at FROM touches
    GROUP BY client_ip, bucket, server_port
    QUALIFY row_number() OVER (PARTITION BY client_ip ORDER BY peak_servers DESC, bucket) = 1
), over_ports AS (
    SELECT client_ip, count(DISTINCT server_port) AS peak_ports, bucket AS peak_ports_at FROM touches
    GROUP BY client_ip, bucket, server_ip
    QUALIFY row_number() OVER (PARTITION BY client_ip ORDER BY peak_ports DESC, bucket) = 1
)
SELECT * FROM over_servers JOIN over_ports USING (client_ip)
