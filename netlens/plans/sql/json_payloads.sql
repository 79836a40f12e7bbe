-- The saved payloads with their body as JSON, null if it is broken.
SELECT * REPLACE (CASE WHEN json_valid(body) THEN body::JSON END AS body) FROM saved_payloads
