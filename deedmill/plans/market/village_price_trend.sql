-- The median price per square metre by place and quarter.
-- uses: deed_register
WITH quarters AS (
    SELECT district, taluka, village,
           date_trunc('quarter', deed_date)::DATE AS quarter_start,
           count(*) AS sale_count,
           median(price / area_sqm) AS median_rate
    FROM deed_register
    WHERE doc_type = 'खरेदीखत' AND price > 0 AND area_sqm > 0 AND deed_date IS NOT NULL
      AND district IS NOT NULL AND taluka IS NOT NULL AND village IS NOT NULL
    GROUP BY ALL
)
SELECT q.district, q.taluka, q.village, q.quarter_start, q.sale_count, q.median_rate,
       max(q.median_rate / other.median_rate)
           FILTER (other.quarter_start = q.quarter_start - INTERVAL 1 YEAR) AS year_ratio,
       sum(other.sale_count) FILTER (
           other.quarter_start BETWEEN q.quarter_start - INTERVAL 9 MONTH AND q.quarter_start
       )::BIGINT AS trailing_sales
FROM quarters q
JOIN quarters other USING (district, taluka, village)
GROUP BY ALL
