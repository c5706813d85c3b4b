SELECT source_file, release_id, ocid, release_date, tender_value_amount
FROM (SELECT DISTINCT * EXCLUDE (row_id, loaded_at, x_link) FROM tenders)
