-- The cells whose translation from Marathi differs from their translation from Hindi.
-- uses: translated_values
SELECT row_index, cell_name, from_hi AS old_text, from_mr AS new_text
FROM (
    SELECT row_index,
           unnest(['doc_type', 'office', 'buyer_name', 'seller_name', 'other_info']) AS cell_name,
           unnest([doc_type, office, executant, claimant, other_info]) AS source_text
    FROM deed_records
)
JOIN translated_values USING (source_text)
WHERE from_hi <> from_mr
