-- The listed links without a whole download, in order of first listing.
-- uses: whole_downloads
WITH links AS (
    SELECT index2_url AS url, count(*) AS record_count, min(row_index) AS first_row
    FROM deed_records
    WHERE regexp_matches(index2_url, '^https?://')
    GROUP BY url
), tried AS (
    SELECT url, count(*) AS attempts, last(status ORDER BY fetched_at, response_id) AS last_status
    FROM pdf_responses
    GROUP BY url
)
SELECT row_number() OVER (ORDER BY first_row) AS sl_no,
       url AS pdf_urls, record_count, coalesce(attempts, 0) AS attempts, last_status
FROM links
LEFT JOIN tried USING (url)
WHERE url NOT IN (SELECT url FROM whole_downloads)
