SELECT row_id, currency, quote_date AS release_day, close_rate AS rate_units_per_usd,
    amount / close_rate AS value_usd
FROM (SELECT *, CAST(released_at AS DATE) AS quote_date FROM ${cleaned_tenders})
JOIN ticker_map USING (currency)
LEFT JOIN (SELECT * FROM ${standing_closes} WHERE isfinite(close_rate) AND close_rate > 0)
    USING (ticker, quote_date)
WHERE ticker_role = 'primary' AND released_at IS NOT NULL AND amount IS NOT NULL
