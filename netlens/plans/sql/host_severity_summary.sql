-- uses: host_alert_breakdown
WITH labelled AS (
    SELECT *, nullif(upper(severity[1]) || lower(severity[2:]), '') AS stated, coalesce(stated, 'Unknown') AS label
    FROM host_alert_breakdown
), per_label AS (
    SELECT host_ip, window_end, string_agg(label || ': ' || total, ', ' ORDER BY label) AS sums
    FROM (SELECT host_ip, window_end, label, sum(alert_count) AS total FROM labelled GROUP BY ALL)
    GROUP BY ALL
)
SELECT host_ip, window_end, sum(alert_count)::BIGINT AS total,
    sum(if(label = 'Critical', alert_count, 0))::BIGINT AS severity_critical,
    sum(if(label = 'High', alert_count, 0))::BIGINT AS severity_high,
    sum(if(label = 'Medium', alert_count, 0))::BIGINT AS severity_medium,
    sum(if(label = 'Low', alert_count, 0))::BIGINT AS severity_low,
    sum(if(label = 'Info', alert_count, 0))::BIGINT AS severity_info,
    'Total: ' || total || ' | ' || sums || ' | ' || string_agg(
        coalesce(alert_name, 'Unknown') || ' [' || coalesce(stated, '?') || ']: ' || alert_count, ' | ' ORDER BY position
    ) AS message
FROM labelled JOIN per_label USING (host_ip, window_end)
GROUP BY host_ip, window_end, sums
