-- uses: ids_ingest
SELECT * FROM ids_ingest
WHERE epoch_ms(timestamp_ms) >= TIMESTAMP '2025-03-09 01:00' AND epoch_ms(timestamp_ms) < TIMESTAMP '2025-03-10 01:00'
