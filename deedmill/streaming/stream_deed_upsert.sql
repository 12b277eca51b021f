-- Each deed's newest record, with how often and since when it was seen.
SELECT office, reg_year, doc_no, row_index,
       doc_type, executant, claimant, other_info, index2_url, scraped_at,
       min(scraped_at) OVER deed AS first_seen_at,
       count(*) OVER deed AS times_seen
FROM deed_records
WHERE office <> '' AND reg_year <> '' AND doc_no <> ''
WINDOW deed AS (PARTITION BY office, reg_year, doc_no)
QUALIFY row_number() OVER (deed ORDER BY scraped_at DESC, row_index DESC) = 1
