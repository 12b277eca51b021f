-- The mortgages of each taker, open and released.
-- uses: deed_register, deed_parties
WITH mortgages AS (
    SELECT * FROM deed_register m,
        (SELECT count(*) = 0 AS is_open, min(r.deed_date) AS released_on FROM deed_register r
         WHERE r.doc_type = 'गहाणमुक्ती' AND r.office = m.office
           AND r.cited_year = m.deed_year AND r.cited_no = m.deed_no)
    WHERE doc_type = 'गहाणखत'
)
SELECT lender,
       count(*) AS mortgage_count,
       count(*) FILTER (is_open) AS open_count,
       try_cast(coalesce(sum(price) FILTER (is_open), 0) AS BIGINT) AS open_amount,
       avg(released_on - deed_date) FILTER (released_on >= deed_date) AS mean_days_to_release
FROM mortgages
LEFT JOIN (SELECT DISTINCT row_index, party_name AS lender FROM deed_parties
           WHERE role = 'claimant') USING (row_index)
GROUP BY lender
