-- One cleaned name per line of each record's two party cells.
WITH cells AS (
    SELECT row_index, 'executant' AS role, executant AS cell FROM deed_records
    UNION ALL
    SELECT row_index, 'claimant', claimant FROM deed_records
), lines AS (
    SELECT row_index, role,
           unnest(string_split(cell, chr(10))) AS line,
           generate_subscripts(string_split(cell, chr(10)), 1) AS line_no
    FROM cells
), cleaned AS (
    SELECT row_index, role, line_no,
           nfc_normalize(regexp_replace(line, '[\x{200C}\x{200D}]', '', 'g')) AS composed,
           trim(regexp_replace(composed, '[\s\v\x{85}\pZ]+', ' ', 'g')) AS spaced,
           regexp_replace(spaced, '^[0-9०-९]+\) ?', '') AS unnumbered,
           lower(regexp_replace(unnumbered, '^(श्री\.|श्रीमती|सौ\.|मे\.) ', '')) AS party_name
    FROM lines
)
SELECT row_index, role,
       row_number() OVER (PARTITION BY row_index, role ORDER BY line_no)::INT AS party_no,
       party_name
FROM cleaned
WHERE party_name <> ''
