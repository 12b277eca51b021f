-- Each page's characters as lines of words.
WITH chars AS (
    SELECT DISTINCT *, regexp_full_match(text, '[\s\v\x{85}\pZ]*') AS blank
    FROM page_objects
    WHERE kind = 'char' AND text IS NOT NULL
), stepped AS (
    SELECT *, top - lag(top) OVER (PARTITION BY doc_id, page_no ORDER BY top) AS step FROM chars
), lined AS (
    SELECT *, count(*) FILTER (step > 3) OVER (PARTITION BY doc_id, page_no ORDER BY top) AS line
    FROM stepped
), spaced AS (
    SELECT *, coalesce(lag(blank) OVER along OR x0 - lag(x1) OVER along > 3, true) AS starts_word
    FROM lined
    WINDOW along AS (PARTITION BY doc_id, page_no, line ORDER BY x0, obj_id)
)
SELECT doc_id, page_no,
       (row_number() OVER (PARTITION BY doc_id, page_no ORDER BY line) - 1)::INT AS line_no,
       string_agg(if(starts_word, ' ', '') || text, '' ORDER BY x0, obj_id)[2:] AS line_text,
       count(*) FILTER (starts_word)::INT AS word_count
FROM spaced
WHERE NOT blank
GROUP BY doc_id, page_no, line
