SELECT row_id, release_date, released_at FROM ${cleaned_tenders}
