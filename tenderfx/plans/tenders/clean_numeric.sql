SELECT row_id, tender_value_amount, amount FROM ${cleaned_tenders}
