SELECT quote_date, currency, close_rate AS rate_units_per_usd
FROM ${study_closes} JOIN ticker_map USING (ticker)
WHERE ticker_role = 'fallback' AND currency IN ${missing_currencies}
