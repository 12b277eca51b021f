-- Each distinct downloaded file, with the responses and links that carry it.
-- uses: whole_downloads
WITH files AS (
    SELECT *, row_number() OVER (PARTITION BY url
                                 ORDER BY fetched_at DESC, response_id DESC) = 1 AS is_current
    FROM whole_downloads
)
SELECT sha256(content) AS sha256,
       octet_length(content) AS size_bytes,
       count(*) AS response_count,
       count(DISTINCT url) AS url_count,
       count(*) FILTER (is_current) AS current_url_count,
       min(fetched_at) AS first_fetched_at
FROM files
GROUP BY content
