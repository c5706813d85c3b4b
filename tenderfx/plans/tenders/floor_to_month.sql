SELECT row_id, month FROM ${cleaned_tenders}
