-- Each distinct party name spelled in Latin letters.
-- uses: deed_parties
WITH names AS (
    SELECT party_name, count(*) AS mention_count FROM deed_parties GROUP BY party_name
), letters AS (
    SELECT *, party_name[n] AS letter, party_name[n + 1] AS next_letter
    FROM (SELECT *, unnest(generate_series(1, length(party_name))) AS n FROM names)
)
SELECT party_name,
       string_agg(
           CASE WHEN translation IS NULL THEN letter
                WHEN letter BETWEEN 'क' AND 'ह' AND unicode(next_letter) BETWEEN 2304 AND 2361
                    THEN translation || 'a'
                ELSE translation END, '' ORDER BY n) AS roman_name,
       NOT regexp_matches(roman_name, '[\x{0900}-\x{097F}]') AS is_complete,
       mention_count
FROM letters
LEFT JOIN glossary ON term = letter AND src_lang = 'deva' AND dst_lang = 'latn'
GROUP BY party_name, mention_count
