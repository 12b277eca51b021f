-- The ten records with the highest BM25 score for each saved search text.
WITH texts AS (
    SELECT row_index, NULL AS free_text, other_info AS text FROM deed_records
    UNION ALL
    SELECT DISTINCT NULL::BIGINT, free_text, free_text FROM search_requests
), tokens AS (
    SELECT row_index, free_text,
           unnest(regexp_extract_all(lower(translate(text, '०१२३४५६७८९', '0123456789')),
                                     '[\pL\pM\p{Nd}]+')) AS token
    FROM texts
), postings AS (
    SELECT row_index, token, count(*) AS f,
           sum(count(*)) OVER (PARTITION BY row_index) AS d,
           count(*) OVER (PARTITION BY token) AS n
    FROM tokens WHERE row_index IS NOT NULL GROUP BY row_index, token
), corpus AS (
    SELECT count(DISTINCT row_index) AS total, sum(f) / total AS mean_length FROM postings
), scores AS (
    SELECT free_text, row_index,
           sum(ln(1 + ((SELECT total FROM corpus) - n + 0.5) / (n + 0.5)) * 2.2 * f
               / (f + 1.2 * (0.25 + 0.75 * d / (SELECT mean_length FROM corpus)))) AS score
    FROM (SELECT DISTINCT free_text, token FROM tokens WHERE row_index IS NULL)
    JOIN postings USING (token)
    GROUP BY free_text, row_index
)
SELECT free_text,
       row_number() OVER (PARTITION BY free_text
                          ORDER BY round(score, 6) DESC, row_index)::INT AS hit_rank,
       row_index, score
FROM scores
QUALIFY hit_rank <= 10
