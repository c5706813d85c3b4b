SELECT row_id, tender_value_currency AS currency FROM tenders
