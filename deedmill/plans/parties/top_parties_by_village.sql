-- The five names with the most deeds per place and role.
-- uses: deed_register, deed_parties
WITH deeds AS (
    SELECT *, count(*) OVER (PARTITION BY district, taluka, village) AS place_deeds
    FROM deed_register
    WHERE district IS NOT NULL AND taluka IS NOT NULL AND village IS NOT NULL
), counts AS (
    SELECT district, taluka, village, role, party_name, place_deeds,
           count(DISTINCT row_index) AS deed_count
    FROM deeds JOIN deed_parties USING (row_index)
    GROUP BY ALL
)
SELECT district, taluka, village, role,
       row_number() OVER (PARTITION BY district, taluka, village, role
                          ORDER BY deed_count DESC, party_name)::INT AS party_rank,
       party_name, deed_count, deed_count / place_deeds AS deed_share
FROM counts
QUALIFY party_rank <= 5
