SELECT row_id, source, link AS x_link, amount, released_at, month, currency FROM ${cleaned_tenders}
