-- When each link was first listed and first downloaded.
WITH listed AS (
    SELECT index2_url AS url, min(scraped_at) AS listed_at
    FROM deed_records WHERE regexp_matches(index2_url, '^https?://') GROUP BY url
), downloaded AS (
    SELECT url, min(fetched_at) AS downloaded_at FROM pdf_responses WHERE status = 200 GROUP BY url
)
SELECT url, listed_at, downloaded_at,
       CASE WHEN downloaded_at IS NULL THEN 'missing'
            WHEN downloaded_at < listed_at THEN 'early'
            WHEN downloaded_at <= listed_at + INTERVAL 48 HOUR THEN 'on_time'
            ELSE 'late' END AS verdict
FROM listed
LEFT JOIN downloaded USING (url)
