-- Each host's bursts of at least three failures, at most five minutes apart.
WITH failed AS (
    SELECT url, fetched_at, lower(regexp_extract(url, '://([^/?#]*)', 1)) AS host
    FROM pdf_responses
    WHERE contains(url, '://') AND (status IS NULL OR status = 429 OR status >= 500)
), paused AS (
    SELECT *, fetched_at > lag(fetched_at) OVER (PARTITION BY host ORDER BY fetched_at)
                           + INTERVAL 5 MINUTE AS after_pause
    FROM failed
), bursts AS (
    SELECT *, count(*) FILTER (after_pause) OVER (PARTITION BY host ORDER BY fetched_at) AS burst
    FROM paused
)
SELECT host, min(fetched_at) AS started_at, max(fetched_at) AS ended_at,
       count(*) AS failures, count(DISTINCT url) AS url_count
FROM bursts
GROUP BY host, burst
HAVING failures >= 3
