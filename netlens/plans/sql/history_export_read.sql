-- uses: response_elements
SELECT payload_id, place AS sample_pos,
    TRY_CAST(regexp_extract(element ->> '$.itemid', '^\d{1,18}$') AS BIGINT) AS itemid,
    TRY_CAST(regexp_extract(element ->> '$.clock', '^\d{1,18}$') AS BIGINT) AS clock,
    CASE WHEN clock < 100000000000 THEN epoch_ms(clock * 1000) END AS ts, element ->> '$.value' AS value
FROM response_elements
WHERE kind = 'history_response'
