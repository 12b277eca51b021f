-- The Devanagari words of the text cells that the Hindi glossary lacks.
WITH cells AS (
    SELECT row_index, unnest([doc_type, office, executant, claimant, other_info]) AS cell
    FROM deed_records
), words AS (
    SELECT row_index, unnest(regexp_extract_all(cell, '[\pL\pM]+')) AS word FROM cells
)
SELECT word,
       count(*) AS occurrences,
       count(DISTINCT row_index) AS record_count,
       min(row_index) AS first_row_index,
       any_value(translation) AS marathi_translation
FROM words
LEFT JOIN glossary ON term = word AND src_lang = 'mr' AND dst_lang = 'en'
WHERE regexp_matches(word, '[\x{0900}-\x{097F}]')
  AND word NOT IN (SELECT term FROM glossary WHERE src_lang = 'hi' AND dst_lang = 'en')
GROUP BY word
