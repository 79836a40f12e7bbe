-- Each batch aligns all samples so far for the minutes that are settled and still open. The first complete row counts.
-- uses: slot_samples
WITH arrivals AS (
    SELECT DISTINCT clock,
        1 + (clock >= epoch(TIMESTAMP '2025-03-10 00:20:00'))::INT + (clock >= epoch(TIMESTAMP '2025-03-10 00:40:00'))::INT
            + (clock % 7 = 0)::INT AS arrival
    FROM mon_history
), limits AS (
    SELECT batch_no, max(clock) - 75 AS settled_to, max(clock) FILTER (arrival < batch_no) - 75 - 1800 AS closed_to
    FROM (VALUES (1), (2), (3), (4)) AS batches(batch_no) JOIN arrivals ON arrival <= batch_no
    GROUP BY batch_no
), nearest AS (
    SELECT * FROM slot_samples JOIN arrivals USING (clock)
    JOIN limits ON arrival <= batch_no AND slot <= settled_to AND coalesce(slot > closed_to, true)
    QUALIFY row_number() OVER (PARTITION BY ip, slot, metric, batch_no
        ORDER BY abs(clock - slot), clock DESC, itemid DESC, value DESC NULLS LAST) = 1
)
SELECT ip, slot * 1000 AS timestamp_ms, hostname,
    max(value) FILTER (metric = 'response_time') AS response_time, max(value) FILTER (metric = 'cpu_load') AS cpu_load,
    max(value) FILTER (metric = 'memory_usage') AS memory_usage, max(value) FILTER (metric = 'packet_loss') AS packet_loss,
    batch_no
FROM nearest
GROUP BY ip, slot, hostname, batch_no
HAVING count(value) = 4
QUALIFY batch_no = min(batch_no) OVER (PARTITION BY ip, slot)
