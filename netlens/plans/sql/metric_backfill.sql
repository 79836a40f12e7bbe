-- uses: metric_minute_align, metric_batch_union
SELECT * FROM metric_minute_align m
WHERE NOT EXISTS (FROM metric_batch_union WHERE ip = m.ip AND timestamp_ms // 60000 = m.timestamp_ms // 60000)
