SELECT file_id, source_file AS source, ocid FROM ${core_cells}
