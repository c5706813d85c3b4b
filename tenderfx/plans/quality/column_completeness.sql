SELECT source_file, column_name, count(*) - count(cell) AS n_null,
    count(*) FILTER (cell = '') AS n_empty, count(*) FILTER (cell <> '') AS n_filled,
    CAST(max(length(cell)) AS INTEGER) AS max_length
FROM tenders
UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (row_id, source_file, loaded_at))))
GROUP BY source_file, column_name
