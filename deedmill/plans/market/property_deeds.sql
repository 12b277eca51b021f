-- The dated deeds that name a property in a known place.
-- uses: deed_register
SELECT *
FROM deed_register
WHERE deed_date IS NOT NULL AND property_no IS NOT NULL
  AND district IS NOT NULL AND taluka IS NOT NULL AND village IS NOT NULL
