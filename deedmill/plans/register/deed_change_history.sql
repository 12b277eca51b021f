-- One row per unbroken stretch of equal scrapes of a deed.
WITH compared AS (
    SELECT *, row_number() OVER scrapes AS scrape_no,
           concat_ws(',',
               if(doc_type IS DISTINCT FROM lag(doc_type) OVER scrapes, 'doc_type', NULL),
               if(executant IS DISTINCT FROM lag(executant) OVER scrapes, 'executant', NULL),
               if(claimant IS DISTINCT FROM lag(claimant) OVER scrapes, 'claimant', NULL),
               if(other_info IS DISTINCT FROM lag(other_info) OVER scrapes, 'other_info', NULL),
               if(index2_url IS DISTINCT FROM lag(index2_url) OVER scrapes, 'index2_url', NULL)
           ) AS changed
    FROM deed_records
    WHERE office <> '' AND reg_year <> '' AND doc_no <> ''
    WINDOW scrapes AS (PARTITION BY office, reg_year, doc_no ORDER BY scraped_at, row_index)
), versioned AS (
    SELECT *, sum((scrape_no = 1 OR changed <> '')::INT)
                  OVER (PARTITION BY office, reg_year, doc_no ORDER BY scrape_no)::INT AS version_no
    FROM compared
)
SELECT office, reg_year, doc_no, version_no,
       arg_min(row_index, scrape_no) AS row_index,
       min(scraped_at) AS valid_from,
       lead(min(scraped_at)) OVER (PARTITION BY office, reg_year, doc_no
                                   ORDER BY version_no) AS valid_to,
       count(*) AS times_seen,
       if(version_no > 1, arg_min(changed, scrape_no), NULL) AS changed_cells
FROM versioned
GROUP BY office, reg_year, doc_no, version_no
