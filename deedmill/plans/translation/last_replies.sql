-- The last answered call for each source text.
SELECT *
FROM translation_log
WHERE status = 200 AND english IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY source_text ORDER BY called_at DESC, call_id DESC) = 1
