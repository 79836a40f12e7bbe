-- uses: slot_samples
WITH nearest AS (
    SELECT * FROM slot_samples
    QUALIFY row_number() OVER (
        PARTITION BY ip, slot, metric ORDER BY abs(clock - slot), clock DESC, itemid DESC, value DESC NULLS LAST) = 1
)
SELECT ip, slot * 1000 AS timestamp_ms, hostname,
    max(value) FILTER (metric = 'response_time') AS response_time, max(value) FILTER (metric = 'cpu_load') AS cpu_load,
    max(value) FILTER (metric = 'memory_usage') AS memory_usage, max(value) FILTER (metric = 'packet_loss') AS packet_loss
FROM nearest
GROUP BY ip, slot, hostname
HAVING count(value) > 0
