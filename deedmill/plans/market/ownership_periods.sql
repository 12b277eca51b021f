-- The takers of each sale or gift, until the property's next transfer.
-- uses: property_deeds, deed_parties
WITH sides AS (
    SELECT row_index,
           list(DISTINCT party_name) FILTER (role = 'executant') AS givers,
           list(DISTINCT party_name) FILTER (role = 'claimant') AS takers
    FROM deed_parties GROUP BY row_index
), transfers AS (
    SELECT *, lead(deed_date) OVER chain AS owned_to, lag(takers) OVER chain AS owners
    FROM property_deeds
    LEFT JOIN sides USING (row_index)
    WHERE doc_type IN ('खरेदीखत', 'बक्षीसपत्र')
    WINDOW chain AS (PARTITION BY district, taluka, village, property_no
                     ORDER BY deed_date, deed_no, row_index)
)
SELECT row_index, unnest(takers) AS owner_name, district, taluka, village, property_no,
       deed_date AS owned_from, owned_to, NOT list_has_any(givers, owners) AS title_break
FROM transfers
