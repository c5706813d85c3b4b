SELECT download_id, quote_date, ticker, coalesce(currency, ticker) AS currency, close_rate
FROM ${extract_close_nested} LEFT JOIN ticker_map USING (ticker)
