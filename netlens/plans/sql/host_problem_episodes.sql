-- uses: polled_alerts
WITH problems AS (
    SELECT host_ip, poll_time, count(*) AS seen,
        lag(poll_time) OVER (PARTITION BY host_ip ORDER BY poll_time)
            IS DISTINCT FROM poll_time - INTERVAL 5 MINUTE AS begins
    FROM polled_alerts
    GROUP BY host_ip, poll_time
    HAVING count(*) > 1
)
SELECT host_ip, min(poll_time) AS started_at, max(poll_time) + INTERVAL 5 MINUTE AS cleared_at, count(*) AS polls,
    max(seen) AS peak, if(peak > 5, 'HIGH', 'WARNING') AS priority
FROM (SELECT *, count_if(begins) OVER (PARTITION BY host_ip ORDER BY poll_time) AS episode FROM problems)
GROUP BY host_ip, episode
