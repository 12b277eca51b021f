-- The distinct cell values without a reply, most used first, in batches of 100.
-- uses: last_replies
WITH used AS (
    SELECT source_text, count(*) AS cell_count
    FROM (SELECT unnest([doc_type, office, executant, claimant, other_info]) AS source_text
          FROM deed_records)
    WHERE source_text <> ''
    GROUP BY source_text
)
SELECT source_text, cell_count,
       length(source_text)::INT AS char_count,
       (SELECT count(*) FROM translation_log l WHERE l.source_text = u.source_text) AS failed_calls,
       (row_number() OVER (ORDER BY cell_count DESC, source_text) - 1) // 100 AS batch_no
FROM used u
ANTI JOIN last_replies USING (source_text)
