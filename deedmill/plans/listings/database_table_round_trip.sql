-- What goes into the database must come back unchanged.
SELECT row_index, serial_no, doc_no, doc_type, office, reg_year,
       executant, claimant, other_info, index2_url
FROM deed_records
