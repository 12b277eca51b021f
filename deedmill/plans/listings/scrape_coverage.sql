-- Records and pages per village and year, with zeros for what was never scraped.
WITH records AS (
    SELECT search_year, district, taluka, village, count(*) AS n, max(scraped_at) AS seen
    FROM deed_records GROUP BY ALL
), captures AS (
    SELECT search_year, district, taluka, village, count(*) AS n, max(captured_at) AS seen
    FROM result_pages GROUP BY ALL
), wanted AS (
    SELECT *, unnest(range(2018, 2024))::VARCHAR AS search_year FROM portal_villages
)
SELECT village_id, search_year, district, taluka, village,
       coalesce(records.n, 0) AS record_count,
       coalesce(captures.n, 0) AS page_count,
       greatest(records.seen, captures.seen) AS last_seen
FROM wanted
LEFT JOIN records USING (search_year, district, taluka, village)
LEFT JOIN captures USING (search_year, district, taluka, village)
