-- Deed counts and sale totals per year at four levels.
-- uses: deed_register
SELECT deed_year,
       CASE grouping(district, taluka, village)
           WHEN 0 THEN 'village' WHEN 1 THEN 'taluka' WHEN 3 THEN 'district' ELSE 'all'
       END AS level,
       district, taluka, village,
       count(*) AS deed_count,
       count(*) FILTER (doc_type = 'खरेदीखत') AS sale_count,
       count(*) FILTER (doc_type = 'गहाणखत') AS mortgage_count,
       try_cast(coalesce(sum(price) FILTER (doc_type = 'खरेदीखत'), 0) AS BIGINT) AS sale_total,
       count(*) FILTER (doc_type = 'खरेदीखत' AND price > 0 AND price < official_value)
           AS below_value_count
FROM deed_register
GROUP BY deed_year, ROLLUP (district, taluka, village)
