-- Calls, characters and failures in the hours that start at every quarter hour.
WITH windows AS (
    SELECT *, time_bucket(INTERVAL 15 MINUTE, called_at) - to_minutes(unnest([0, 15, 30, 45]))
                  AS window_start
    FROM translation_log
)
SELECT window_start,
       count(*) AS calls,
       sum(length(source_text))::BIGINT AS chars_sent,
       count(*) FILTER (status IS DISTINCT FROM 200) AS failed_calls,
       count(*) FILTER (status = 429) AS throttled_calls
FROM windows
GROUP BY window_start
