-- Each record's details, translated from the language that knows more of their words.
-- uses: translated_values
SELECT row_index,
       CASE WHEN hi_words > mr_words THEN 'hi' WHEN mr_words > 0 THEN 'mr' END AS src_lang,
       coalesce(greatest(hi_words, mr_words), 0)::INT AS known_words,
       if(hi_words > mr_words, from_hi, from_mr) AS english
FROM deed_records
LEFT JOIN translated_values ON source_text = other_info
