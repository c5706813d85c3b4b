SELECT row_id, tender_title, tender_description FROM ${cleaned_tenders} WHERE is_match
