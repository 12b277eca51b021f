-- Every distinct text cell translated word by word, from Hindi and from Marathi.
WITH texts AS (
    SELECT DISTINCT unnest([doc_type, office, executant, claimant, other_info]) AS source_text
    FROM deed_records
), pieces AS (
    SELECT source_text, unnest(parts) AS term, generate_subscripts(parts, 1) AS n
    FROM (SELECT source_text, regexp_extract_all(source_text, '[\pL\pM]+|[^\pL\pM]+|^$') AS parts
          FROM texts)
), terms AS (
    SELECT term,
           any_value(translation) FILTER (src_lang = 'hi') AS hi,
           any_value(translation) FILTER (src_lang = 'mr') AS mr
    FROM glossary
    WHERE dst_lang = 'en' AND regexp_full_match(term, '[\pL\pM]+')
    GROUP BY term
)
SELECT source_text,
       string_agg(coalesce(hi, term), '' ORDER BY n) AS from_hi,
       string_agg(coalesce(mr, term), '' ORDER BY n) AS from_mr,
       count(hi) AS hi_words,
       count(mr) AS mr_words
FROM pieces
LEFT JOIN terms USING (term)
GROUP BY source_text
