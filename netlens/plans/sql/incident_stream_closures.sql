-- uses: incident_stream
SELECT * FROM incident_stream
