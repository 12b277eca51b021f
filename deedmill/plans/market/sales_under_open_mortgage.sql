-- Each sale with the mortgages on its property that were open on the day.
-- uses: deed_register, property_deeds
WITH mortgages AS (
    SELECT *, (SELECT min(deed_date) FROM deed_register r
               WHERE r.doc_type = 'गहाणमुक्ती' AND r.office = m.office
                 AND r.cited_year = m.deed_year AND r.cited_no = m.deed_no) AS released_on
    FROM property_deeds m
    WHERE doc_type = 'गहाणखत'
)
SELECT s.row_index AS sale_row_index, m.row_index AS mortgage_row_index,
       s.deed_date AS sale_date, m.deed_date AS mortgage_date,
       released_on, m.price AS mortgage_amount
FROM property_deeds s
JOIN mortgages m USING (district, taluka, village, property_no)
WHERE s.doc_type = 'खरेदीखत' AND m.deed_date < s.deed_date
  AND (released_on IS NULL OR released_on > s.deed_date)
