"""Reference implementations of selected corpus queries in DuckDB SQL. Input tables must have unique ids.

They use all-pairs comparisons and unbounded windows, providing a baseline for validating the scalable implementations.
"""

_LOWERCASE_TRANSLATE_ARGS = "'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'"

EXACT_DUPLICATES_SQL = r"""
WITH texts AS (
    SELECT doc_id, length(coalesce(text, '')) AS chars,
           regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]', '', 'g') AS content
    FROM documents
)
SELECT doc_id,
       first_value(doc_id) OVER preferred AS keep_id,
       count(*) OVER (PARTITION BY content) AS group_size,
       row_number() OVER preferred = 1 AS kept,
       sha256(content) AS text_sha256
FROM texts
WINDOW preferred AS (PARTITION BY content ORDER BY chars DESC, doc_id)
"""

COMMON_LINES_SQL = rf"""
WITH lines AS (
    SELECT doc_id, unnest(parts) AS line, generate_subscripts(parts, 1) AS line_no
    FROM (SELECT doc_id, string_split(coalesce(text, ''), chr(10)) AS parts FROM documents)
), keyed AS (
    SELECT *, translate(regexp_replace(line, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g'), {_LOWERCASE_TRANSLATE_ARGS}) AS key
    FROM lines
), common AS (
    SELECT key, max(doc_id) AS keeper FROM keyed WHERE length(key) >= 20 GROUP BY key HAVING count(DISTINCT doc_id) >= 3
), judged AS (
    SELECT *, coalesce(doc_id <> keeper, false) AS dropped FROM keyed LEFT JOIN common USING (key)
)
SELECT doc_id,
       count(*) AS n_lines,
       count(*) FILTER (dropped) AS n_dropped,
       sha256(coalesce(string_agg(line, chr(10) ORDER BY line_no) FILTER (NOT dropped), '')) AS kept_sha256
FROM judged
GROUP BY doc_id
"""

NEAR_DUPLICATES_SQL = rf"""
WITH RECURSIVE split AS (
    SELECT doc_id, regexp_extract_all(translate(text, {_LOWERCASE_TRANSLATE_ARGS}), '[^\x20\x09-\x0D]+') AS words FROM documents
), shingles AS (
    SELECT doc_id, unnest(words[:-2]) || ' ' || unnest(words[2:]) AS shingle FROM split WHERE len(words) > 1
    UNION
    SELECT doc_id, words[1] FROM split WHERE len(words) = 1
), sizes AS (
    SELECT doc_id, count(shingle) AS n_shingles FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
), pairs AS (
    SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS shared
    FROM shingles a JOIN shingles b USING (shingle)
    GROUP BY ALL
), links AS (
    SELECT one, other
    FROM pairs JOIN sizes a ON a.doc_id = one JOIN sizes b ON b.doc_id = other
    WHERE 100 * shared >= 80 * (a.n_shingles + b.n_shingles - shared)
), reach AS (
    SELECT doc_id, doc_id AS reached FROM documents
    UNION
    SELECT doc_id, other FROM reach JOIN links ON reached = one
)
SELECT doc_id, n_shingles, min(reached) AS component_id, min(reached) = doc_id AS kept
FROM reach JOIN sizes USING (doc_id)
GROUP BY doc_id, n_shingles
"""

RULE_VERDICTS_SQL = r"""
WITH split AS (
    SELECT doc_id, source, coalesce(text, '') AS body,
           regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words,
           [line FOR line IN string_split(body, chr(10)) IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines
    FROM documents
), windows AS (
    SELECT doc_id, place, string_agg(word, ' ') OVER eight AS passage
    FROM (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split)
    WINDOW eight AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 7 FOLLOWING)
    QUALIFY count(*) OVER eight = 8
), repeats AS (
    SELECT doc_id, count(DISTINCT place + step) AS covered
    FROM (SELECT * FROM windows QUALIFY count(*) OVER (PARTITION BY doc_id, passage) > 1), range(8) AS steps(step)
    GROUP BY doc_id
), measured AS (
    SELECT doc_id, source,
           len(words) AS n_words,
           length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
           len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols,
           len(lines) - len(list_distinct(lines)) AS n_dup_lines,
           coalesce(covered, 0) AS n_repeat_words,
           n_words < 20 OR 100 * n_repeat_words > 30 * n_words AS base_failed,
           concat_ws(',', if(n_words < 20, 'too_short', NULL),
                          if(100 * n_repeat_words > 30 * n_words, 'repeated_passages', NULL),
                          if(4 * n_symbols > n_words, 'symbols', NULL),
                          if(2 * n_dup_lines > len(lines), 'repeated_lines', NULL)) AS failed_rules
    FROM split LEFT JOIN repeats USING (doc_id)
), hosts AS (
    SELECT source, count(*) AS trials, count(*) FILTER (failed_rules <> '') AS failures,
           (sum(failures) OVER () + 1) / (sum(trials) OVER () + 2) AS mean
    FROM measured WHERE source IS NOT NULL GROUP BY source
), prior AS (
    SELECT sum((failures / trials - mean) ** 2 - mean * (1 - mean) / trials) AS excess,
           sum(mean * (1 - mean) * (1 - 1 / trials)) AS room,
           least(greatest(if(excess > 0, room / excess - 1, 1000), 2), 1000) AS strength
    FROM hosts WHERE trials > 1
), verdicts AS (
    SELECT source, (strength * mean + failures) / (strength + trials) AS rate,
           rate - 1.6448536 * sqrt(rate * (1 - rate) / (strength + trials + 1)) > 0.5 AS rejected
    FROM hosts, prior
)
SELECT doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed,
       failed_rules = '' AND rejected IS NOT TRUE AS kept, failed_rules, rejected IS TRUE AS host_rejected
FROM measured LEFT JOIN verdicts USING (source)
"""

FILTER_ORDERS_SQL = r"""
WITH RECURSIVE orders(filter_order) AS (
    SELECT ''
    UNION ALL
    SELECT filter_order || letter
    FROM orders, unnest(['A', 'B', 'C', 'D', 'E']) AS letters(letter)
    WHERE NOT contains(filter_order, letter)
), texts AS (
    SELECT doc_id, coalesce(lang, '') AS part, coalesce(text, '') AS body,
           regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
), judged AS (
    SELECT part, quality, toxic,
           concat(if(len(words) < 100, 'A', ''),
                  if(100 * len(list_distinct(words)) < 80 * len(words), 'B', ''),
                  if(100 * len(regexp_extract_all(body, '[A-Z]')) > 10 * length(body), 'C', ''),
                  if(regexp_matches(body, '[#$%&*|]'), 'D', ''),
                  if(doc_id > min(doc_id) OVER (PARTITION BY body), 'E', '')) AS failed
    FROM texts LEFT JOIN labels USING (doc_id)
), steps AS (
    SELECT *, filter_order[step] AS letter, contains(failed, filter_order[step]) AS fails,
           translate(failed, left(filter_order, step - 1), '') <> failed AS gone
    FROM judged, orders, range(1, 6) AS numbers(step)
    WHERE length(filter_order) = 5
)
SELECT part, filter_order, step::INT AS step,
       count(*) FILTER (NOT gone AND NOT fails) AS kept,
       count(*) FILTER (NOT gone AND fails) AS removed,
       count(*) FILTER (gone AND fails) AS redundant,
       count(*) FILTER (failed = letter) AS unique_fails,
       count(*) FILTER (NOT gone AND fails AND quality = 1) AS good_lost,
       count(*) FILTER (NOT gone AND fails AND toxic = 1) AS toxic_lost,
       (sum(count(*) FILTER (NOT gone AND fails)) OVER (PARTITION BY part, letter))::BIGINT AS shapley
FROM steps
GROUP BY part, filter_order, step, letter
"""
