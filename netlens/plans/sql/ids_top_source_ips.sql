-- uses: last_day_events
SELECT row_number() OVER (ORDER BY count(src_ip) DESC, src_ip)::INT AS position, src_ip, count(src_ip) AS events
FROM last_day_events
GROUP BY src_ip
QUALIFY position <= 50
