-- Each deed with the root of its chain of citations.
-- uses: deed_register
WITH RECURSIVE parents AS (
    SELECT d.row_index, p.row_index AS parent,
           CASE WHEN d.cited_no IS NULL OR d.cited_year IS NULL THEN 'no_citation'
                WHEN (d.cited_year, d.cited_no) >= (d.deed_year, d.deed_no) THEN 'not_earlier'
                ELSE 'not_found' END AS reason
    FROM deed_register d
    LEFT JOIN deed_register p
           ON p.office = d.office AND p.deed_year = d.cited_year AND p.deed_no = d.cited_no
          AND (p.deed_year, p.deed_no) < (d.deed_year, d.deed_no)
), chains AS (
    SELECT row_index, row_index AS root_row_index, 0 AS depth, reason AS root_reason
    FROM parents WHERE parent IS NULL
    UNION ALL
    SELECT parents.row_index, root_row_index, depth + 1, root_reason
    FROM chains JOIN parents ON parent = chains.row_index
)
SELECT * FROM chains
