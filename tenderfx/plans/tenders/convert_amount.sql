SELECT row_id, amount, rate_units_per_usd, value_usd FROM ${valued_tenders}
