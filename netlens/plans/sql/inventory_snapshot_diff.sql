-- uses: host_attributes
SELECT * EXCLUDE (is_current, hostid),
    count(*) FILTER (NOT is_current) AS old_count, count(*) FILTER (is_current) AS new_count
FROM host_attributes
GROUP BY ALL
HAVING old_count <> new_count
