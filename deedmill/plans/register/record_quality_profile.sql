-- Nulls, blanks, script, variety and length of each cell per district.
SELECT district, cell_name,
       count(*) AS row_count,
       count(*) - count(value) AS null_count,
       count(*) FILTER (value = '') AS empty_count,
       count(*) FILTER (regexp_full_match(value, ' +')) AS blank_count,
       count(*) FILTER (regexp_matches(value, '[\x{0900}-\x{097F}]')) AS devanagari_count,
       count(DISTINCT value) AS distinct_count,
       max(length(value))::INT AS max_length
FROM deed_records
UNPIVOT INCLUDE NULLS (value FOR cell_name IN (
    serial_no, doc_no, doc_type, office, reg_year, executant, claimant, other_info, index2_url))
GROUP BY district, cell_name
