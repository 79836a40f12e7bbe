-- uses: metric_items
WITH numbers AS (
    SELECT itemid, clock,
        if(regexp_full_match(value, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *'), TRY_CAST(value AS DOUBLE), NULL) AS raw
    FROM mon_history
)
SELECT hostid, metric, itemid, clock, CASE
    WHEN metric = 'response_time' THEN if(raw BETWEEN -1 AND 100000000, raw * 1000, NULL)
    WHEN raw BETWEEN 0 AND 100 THEN printf('%.3f', raw / 100)::DOUBLE END AS value
FROM numbers JOIN metric_items USING (itemid)
