SELECT file_id, source_file AS source, * EXCLUDE (file_id, source_file) REPLACE (
    list_transform([x_link], lambda cell: ${number_in_cell})[1] AS x_link,
    list_transform([tender_value_amount], lambda cell: ${number_in_cell})[1] AS tender_value_amount
)
FROM ${core_cells}
