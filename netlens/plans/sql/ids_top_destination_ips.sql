-- uses: last_day_events
SELECT row_number() OVER (ORDER BY count(dest_ip) DESC, dest_ip)::INT AS position, dest_ip, count(dest_ip) AS events
FROM last_day_events
GROUP BY dest_ip
QUALIFY position <= 100
