SELECT row_id, currency, month, rate_units_per_usd FROM ${valued_tenders}
