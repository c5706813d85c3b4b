SELECT ticker, coalesce(currency, ticker) AS currency, quote_date, close_rate
FROM fx_quotes LEFT JOIN ticker_map USING (ticker)
