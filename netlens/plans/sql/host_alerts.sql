-- Each alert row once for every monitored host on either side, with the end of its quarter hour.
-- uses: utc_alerts, monitored_ips
SELECT *, time_bucket(INTERVAL 15 MINUTE, ts) + INTERVAL 15 MINUTE AS window_end
FROM (SELECT *, unnest(list_distinct([client_ip, server_ip])) AS host_ip FROM utc_alerts)
WHERE host_ip IN (FROM monitored_ips)
