SELECT ticker, CAST(date_trunc('month', quote_date) AS DATE) AS month,
    coalesce(currency, ticker) AS currency, count(close_rate) AS n_days,
    avg(close_rate) AS rate_units_per_usd
FROM ${standing_closes} LEFT JOIN ticker_map USING (ticker)
GROUP BY ALL
