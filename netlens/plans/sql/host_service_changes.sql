-- A port can enter a list only just after one of its flows, and leave it only seven days after one.
-- uses: utc_flows, monitored_ips
WITH served AS (
    SELECT DISTINCT host_ip, server_port AS port, time_bucket(INTERVAL 5 MINUTE, ts) + INTERVAL 5 MINUTE AS first_poll
    FROM utc_flows JOIN monitored_ips ON host_ip = server_ip
    WHERE server_port < 49152
), polls AS (
    SELECT host_ip, first_poll AS poll_time FROM served UNION SELECT host_ip, first_poll + INTERVAL 7 DAY FROM served
), lists AS (
    SELECT host_ip, poll_time,
        coalesce(list(DISTINCT port ORDER BY port) FILTER (first_poll > poll_time - INTERVAL 7 DAY), []) AS ports,
        coalesce(list(DISTINCT port ORDER BY port) FILTER (first_poll < poll_time), []) AS earlier_ports
    FROM polls JOIN served USING (host_ip)
    WHERE first_poll BETWEEN poll_time - INTERVAL 7 DAY AND poll_time AND poll_time <= TIMESTAMP '2025-03-10 01:00:00'
    GROUP BY ALL
)
SELECT host_ip, poll_time, len(ports) AS services,
    [port FOR port IN ports IF NOT list_contains(earlier_ports, port)] AS opened,
    [port FOR port IN earlier_ports IF NOT list_contains(ports, port)] AS closed
FROM lists
WHERE ports <> earlier_ports
