SELECT row_id, source_file, source FROM ${cleaned_tenders}
