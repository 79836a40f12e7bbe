-- uses: metric_samples_clean
WITH samples AS (
    SELECT * FROM metric_samples_clean WHERE value IS NOT NULL
), grid AS (
    SELECT hostid, metric, unnest(generate_series((min(clock) + 29) // 60 * 60 + 30, max(clock), 60)) AS slot
    FROM samples
    GROUP BY hostid, metric
), uncovered AS (
    SELECT *, slot - 60 * row_number() OVER (PARTITION BY hostid, metric ORDER BY slot) AS run
    FROM grid g
    WHERE NOT EXISTS (FROM samples WHERE hostid = g.hostid AND metric = g.metric AND abs(clock - slot) <= 59)
)
SELECT hostid, metric, epoch_ms(min(slot) * 1000) AS first_slot, epoch_ms(max(slot) * 1000) AS last_slot,
    count(*) AS slots
FROM uncovered
GROUP BY hostid, metric, run
