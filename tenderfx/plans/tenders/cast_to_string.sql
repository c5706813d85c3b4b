SELECT CAST(row_id AS VARCHAR) AS row_id, source_file, release_id FROM tenders
