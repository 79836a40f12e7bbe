-- uses: host_alert_items, host_active_services, host_profile_peer_counts, host_connection_counts
WITH peers AS (
    SELECT * EXCLUDE (window_end)
    FROM (SELECT host_ip, TIMESTAMP '2025-03-10 01:00' AS window_end FROM monitored_ips)
    LEFT JOIN host_profile_peer_counts USING (host_ip, window_end)
    LEFT JOIN host_connection_counts USING (host_ip, window_end)
)
SELECT * FROM host_alert_items
UNION ALL SELECT host_ip, 'services', services, NULL FROM host_active_services
UNION ALL SELECT host_ip, 'services (detail)', NULL, message FROM host_active_services
UNION ALL SELECT host_ip, item, coalesce(value, 0), NULL
    FROM peers UNPIVOT INCLUDE NULLS (value FOR item IN (COLUMNS(* EXCLUDE (host_ip))))
