-- The 50 texts with the smallest digests per language.
-- uses: last_replies
SELECT call_id, detected_lang,
       row_number() OVER (PARTITION BY detected_lang
                          ORDER BY sha256(source_text))::INT AS sample_rank,
       source_text, english
FROM last_replies
QUALIFY sample_rank <= 50
