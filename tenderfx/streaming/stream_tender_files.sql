SELECT file_id, source, ocid, released_at, amount, currency FROM ${cleaned_records}
