-- Each host's alerts once for each of the three polls that see them.
-- uses: host_alerts
SELECT *, time_bucket(INTERVAL 5 MINUTE, ts) + to_minutes(unnest([5, 10, 15])) AS poll_time FROM host_alerts
