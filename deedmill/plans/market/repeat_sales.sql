-- Each sale beside the previous sale of the same property.
-- uses: property_deeds
SELECT row_index,
       lag(row_index) OVER sales AS previous_row_index,
       district, taluka, village, property_no,
       (deed_date - lag(deed_date) OVER sales)::INT AS days_held,
       price / lag(price) OVER sales AS price_ratio
FROM property_deeds
WHERE doc_type = 'खरेदीखत' AND price > 0
WINDOW sales AS (PARTITION BY district, taluka, village, property_no
                 ORDER BY deed_date, deed_no, row_index)
QUALIFY previous_row_index IS NOT NULL
