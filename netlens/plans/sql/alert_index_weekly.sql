SELECT date_trunc('week', fired)::DATE AS week_start, count(*) AS row_count, count(DISTINCT alert_id) AS alert_count,
    min(fired) AS first_ts, max(fired) AS last_ts
FROM (SELECT alert_id, make_timestamp(epoch_us(ts)) AS fired FROM alerts)
GROUP BY ALL
