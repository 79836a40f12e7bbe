-- uses: slot_samples
WITH arrivals AS (
    SELECT DISTINCT clock,
        1 + (clock >= epoch(TIMESTAMP '2025-03-10 00:20:00'))::INT + (clock >= epoch(TIMESTAMP '2025-03-10 00:40:00'))::INT
            + (clock % 7 = 0)::INT AS arrival
    FROM mon_history
), settling AS (
    SELECT slot, min(arrival) AS batch_no
    FROM (SELECT DISTINCT slot FROM slot_samples) JOIN arrivals ON slot + 75 <= clock
    GROUP BY slot
), nearest AS (
    SELECT * FROM slot_samples JOIN arrivals USING (clock) JOIN settling USING (slot)
    WHERE arrival <= batch_no
    QUALIFY row_number() OVER (
        PARTITION BY ip, slot, metric ORDER BY abs(clock - slot), clock DESC, itemid DESC, value DESC NULLS LAST) = 1
)
SELECT ip, slot * 1000 AS timestamp_ms, hostname,
    max(value) FILTER (metric = 'response_time') AS response_time, max(value) FILTER (metric = 'cpu_load') AS cpu_load,
    max(value) FILTER (metric = 'memory_usage') AS memory_usage, max(value) FILTER (metric = 'packet_loss') AS packet_loss,
    batch_no
FROM nearest
GROUP BY ip, slot, hostname, batch_no
HAVING count(value) = 4
