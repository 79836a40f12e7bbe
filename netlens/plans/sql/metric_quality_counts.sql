-- uses: metric_samples_clean
SELECT itemid, hostid, metric, count(value) AS valid, count(clock) - count(value) AS invalid,
    max(clock) FILTER (value IS NOT NULL) AS last_valid_clock
FROM metric_items LEFT JOIN metric_samples_clean USING (itemid, hostid, metric)
GROUP BY ALL
