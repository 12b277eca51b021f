-- The ranges of numbers missing between the deeds of an office and year.
-- uses: numbered_records
SELECT office, deed_year,
       deed_no + 1 AS gap_start,
       lead(deed_no) OVER (PARTITION BY office, deed_year ORDER BY deed_no) - 1 AS gap_end,
       gap_end - gap_start + 1 AS missing_count
FROM (SELECT DISTINCT office, deed_year, deed_no FROM numbered_records)
QUALIFY missing_count > 0
