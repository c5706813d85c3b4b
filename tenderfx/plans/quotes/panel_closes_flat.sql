SELECT download_id, quote_date, ticker, coalesce(currency, ticker) AS currency, close_rate
FROM ${extract_close_flat} LEFT JOIN ticker_map USING (ticker)
