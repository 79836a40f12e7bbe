-- uses: ids_ingest
WITH ranks AS (
    SELECT event_category, row_number() OVER (ORDER BY count(*) DESC, event_category)::INT AS category_rank
    FROM ids_ingest
    WHERE event_category IS NOT NULL
    GROUP BY event_category
)
SELECT line_no, event_type, event_category, category_rank
FROM ids_ingest LEFT JOIN ranks USING (event_category)
WHERE event_category IS NULL OR category_rank <= 10
