SELECT row_id, source, month, currency, amount, rate_units_per_usd, value_usd, status
FROM ${valued_tenders}
