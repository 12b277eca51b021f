-- Texts and characters per cell: of all values, of distinct ones, and of those without a reply.
-- uses: last_replies
WITH cells AS (
    SELECT cell_name, source_text, length(source_text) AS chars,
           row_number() OVER (PARTITION BY cell_name, source_text) = 1 AS is_first,
           source_text NOT IN (SELECT source_text FROM last_replies) AS is_new
    FROM deed_records
    UNPIVOT (source_text FOR cell_name IN (doc_type, office, executant, claimant, other_info))
    WHERE source_text <> ''
)
SELECT cell_name,
       count(*) AS all_texts,
       sum(chars)::BIGINT AS all_chars,
       count(*) FILTER (is_first) AS distinct_texts,
       sum(chars) FILTER (is_first)::BIGINT AS distinct_chars,
       count(*) FILTER (is_first AND is_new) AS new_texts,
       coalesce(sum(chars) FILTER (is_first AND is_new), 0)::BIGINT AS new_chars
FROM cells
GROUP BY cell_name
