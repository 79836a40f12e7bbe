-- uses: slot_samples
WITH runs AS (
    SELECT run_no, epoch(TIMESTAMP '2025-03-10 00:00')::BIGINT + run_no * 1200 AS run_time
    FROM (VALUES (1), (2), (3)) numbers(run_no)
), seen AS (
    SELECT * FROM slot_samples JOIN runs ON clock BETWEEN run_time - 1800 AND run_time - 75
), nearest AS (
    SELECT * FROM seen
    WHERE slot // 60 BETWEEN (run_time - 1800) // 60 AND (run_time - 75) // 60
    QUALIFY row_number() OVER (
        PARTITION BY run_no, ip, slot, metric
        ORDER BY abs(clock - slot), clock DESC, itemid DESC, value DESC NULLS LAST) = 1
)
SELECT ip, slot * 1000 AS timestamp_ms, hostname,
    max(value) FILTER (metric = 'response_time') AS response_time, max(value) FILTER (metric = 'cpu_load') AS cpu_load,
    max(value) FILTER (metric = 'memory_usage') AS memory_usage, max(value) FILTER (metric = 'packet_loss') AS packet_loss,
    run_no
FROM nearest JOIN (SELECT run_no, count(DISTINCT metric) AS required FROM seen GROUP BY run_no) USING (run_no)
GROUP BY run_no, required, ip, slot, hostname
HAVING count(value) = required
QUALIFY row_number() OVER (PARTITION BY ip, slot ORDER BY run_no) = 1
