-- The text cells in English: from an earlier reply if there is one, else word by word.
-- uses: translated_values, last_replies
WITH cells AS (
    SELECT row_index,
           unnest([1, 2, 3, 4, 5]) AS cell_no,
           unnest([doc_type, office, executant, claimant, other_info]) AS source_text
    FROM deed_records
), translated AS (
    SELECT row_index,
           list(if(source_text = '', 'null', coalesce(english, from_hi)) ORDER BY cell_no) AS texts,
           count(english) FILTER (source_text <> '')::INT AS memory_hits
    FROM cells
    LEFT JOIN last_replies USING (source_text)
    LEFT JOIN translated_values USING (source_text)
    GROUP BY row_index
)
SELECT row_index, texts[1] AS doc_type, texts[2] AS office, texts[3] AS buyer_name,
       texts[4] AS seller_name, texts[5] AS other_info, memory_hits
FROM translated
