-- The stored records that each saved search finds, and the first cell that holds its text.
SELECT request_id, row_index, office, doc_no,
       CASE WHEN coalesce(free_text, '') = '' THEN NULL
            WHEN contains(serial_no, free_text) THEN 'serial_no'
            WHEN contains(doc_no, free_text) THEN 'doc_no'
            WHEN contains(doc_type, free_text) THEN 'doc_type'
            WHEN contains(office, free_text) THEN 'office'
            WHEN contains(reg_year, free_text) THEN 'reg_year'
            WHEN contains(executant, free_text) THEN 'executant'
            WHEN contains(claimant, free_text) THEN 'claimant'
            WHEN contains(other_info, free_text) THEN 'other_info'
            WHEN contains(index2_url, free_text) THEN 'index2_url' END AS matched_cell
FROM search_requests
JOIN deed_records USING (search_year, district, taluka, village)
WHERE coalesce(free_text, '') = '' OR matched_cell IS NOT NULL
