-- uses: ids_ingest
SELECT * FROM ids_ingest
