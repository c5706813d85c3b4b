SELECT row_id, currency FROM ${cleaned_tenders}
