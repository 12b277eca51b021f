-- The stored records in English, in slices of 100 rows; empty cells stay empty.
-- uses: translated_values
SELECT row_index,
       (row_number() OVER (ORDER BY row_index) - 1) // 100 AS slice_no,
       serial_no, doc_no,
       (SELECT from_hi FROM translated_values WHERE source_text = r.doc_type) AS doc_type,
       (SELECT from_hi FROM translated_values WHERE source_text = r.office) AS office,
       reg_year,
       (SELECT from_hi FROM translated_values WHERE source_text = r.executant) AS buyer_name,
       (SELECT from_hi FROM translated_values WHERE source_text = r.claimant) AS seller_name,
       (SELECT from_hi FROM translated_values WHERE source_text = r.other_info) AS other_info,
       index2_url
FROM deed_records r
