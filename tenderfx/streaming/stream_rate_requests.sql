SELECT DISTINCT currency AS tender_value_currency, month
FROM ${valued_tenders}
WHERE is_match AND currency IS NOT NULL AND month IS NOT NULL AND coalesce(rate_units_per_usd, 0) = 0
