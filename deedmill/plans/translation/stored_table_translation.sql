-- The stored records in English, with the text "null" for empty cells.
-- uses: translated_values
WITH english AS (
    SELECT source_text, if(source_text = '', 'null', from_hi) AS text FROM translated_values
)
SELECT row_index, serial_no, doc_no,
       (SELECT text FROM english WHERE source_text = r.doc_type) AS doc_type,
       (SELECT text FROM english WHERE source_text = r.office) AS office,
       reg_year,
       (SELECT text FROM english WHERE source_text = r.executant) AS buyer_name,
       (SELECT text FROM english WHERE source_text = r.claimant) AS seller_name,
       (SELECT text FROM english WHERE source_text = r.other_info) AS other_info,
       index2_url
FROM deed_records r
