-- uses: ids_ingest
SELECT sensor, event_type, epoch_ms(timestamp_ms // 300000 * 300000) AS bucket_start,
    count(*) AS events, count(*) FILTER (alert_action = 'blocked') AS blocked
FROM ids_ingest
GROUP BY ALL
