-- Each deed's latest scrape, with its details read into typed columns.
-- uses: numbered_records
WITH deeds AS (
    SELECT * FROM numbered_records
    QUALIFY row_number() OVER (PARTITION BY office, deed_year, deed_no
                               ORDER BY scraped_at DESC, row_index DESC) = 1
), pieces AS (
    SELECT row_index, unnest(parts) AS piece, generate_subscripts(parts, 1) AS n
    FROM (SELECT row_index,
                 string_split(translate(other_info, '०१२३४५६७८९', '0123456789'), ';') AS parts
          FROM deeds)
), labelled AS (
    SELECT row_index, n,
           trim(split_part(piece, ':', 1), ' ') AS label,
           trim(substr(piece, strpos(piece, ':') + 1), ' ') AS value
    FROM pieces WHERE contains(piece, ':')
), details AS (
    SELECT row_index,
           arg_max(value, n) FILTER (label = 'मिळकत') AS property,
           arg_max(value, n) FILTER (label = 'दिनांक') AS dated,
           arg_max(replace(value, ',', ''), n) FILTER (label = 'मोबदला') AS paid,
           arg_max(replace(value, ',', ''), n) FILTER (label = 'बाजारभाव') AS valued,
           arg_max(value, n) FILTER (label = 'क्षेत्र') AS area,
           arg_max(value, n) FILTER (label = 'मूळ दस्त') AS cited
    FROM labelled GROUP BY row_index
)
SELECT office, deed_year, deed_no, row_index, district, taluka, village, doc_type, index2_url,
       nullif(property, '') AS property_no,
       CASE WHEN regexp_full_match(dated, '\d\d?/\d\d?/\d{4}') AND dated NOT LIKE '%/0000'
            THEN try_strptime(dated, '%d/%m/%Y')::DATE END AS deed_date,
       try_cast(regexp_extract(paid, '\d+') AS BIGINT) AS price,
       try_cast(regexp_extract(valued, '\d+') AS BIGINT) AS official_value,
       try_cast(split_part(area, ' ', 1) AS DOUBLE)
           * CASE WHEN regexp_full_match(area, '\d+(\.\d+)? चौ\.मी\.') THEN 1::DOUBLE
                  WHEN regexp_full_match(area, '\d+(\.\d+)? चौ\.फूट') THEN 0.09290304::DOUBLE END
           AS area_sqm,
       try_cast(regexp_extract(cited, '^(\d+)/(\d+)$', 1) AS BIGINT) AS cited_no,
       try_cast(regexp_extract(cited, '^(\d+)/(\d+)$', 2) AS INT) AS cited_year
FROM deeds
LEFT JOIN details USING (row_index)
