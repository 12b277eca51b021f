-- The texts that the service has worded in more than one way.
WITH answers AS (
    SELECT *, english <> lag(english) OVER (PARTITION BY source_text
                                            ORDER BY called_at, call_id) AS changed
    FROM translation_log
    WHERE status = 200 AND english IS NOT NULL
)
SELECT source_text,
       count(*) AS call_count,
       count(DISTINCT english) AS wording_count,
       count(*) FILTER (changed) AS change_count,
       first(english ORDER BY called_at, call_id) AS first_english,
       last(english ORDER BY called_at, call_id) AS last_english,
       max(called_at) FILTER (changed) AS last_changed_at
FROM answers
GROUP BY source_text
HAVING wording_count > 1
