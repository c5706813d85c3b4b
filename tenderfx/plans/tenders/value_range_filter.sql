SELECT row_id, source, value_usd FROM ${valued_tenders} WHERE value_usd > 100 AND value_usd < 10000
