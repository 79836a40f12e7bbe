-- uses: collector_rows
SELECT * EXCLUDE (kind) FROM collector_rows WHERE kind = 'metric_batch'
