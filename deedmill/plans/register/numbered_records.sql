-- The records that identify a deed, with its year and number as numbers.
WITH digits AS (
    SELECT *,
           translate(reg_year, '०१२३४५६७८९', '0123456789') AS year_text,
           translate(doc_no, '०१२३४५६७८९', '0123456789') AS number_text
    FROM deed_records
)
SELECT *, try_cast(year_text AS INT) AS deed_year, try_cast(number_text AS BIGINT) AS deed_no
FROM digits
WHERE regexp_matches(office, '[^ ]')
  AND regexp_full_match(year_text, '[0-9]{4}')
  AND regexp_full_match(number_text, '[0-9]{1,18}')
