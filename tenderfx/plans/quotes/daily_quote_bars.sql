SELECT ticker, quote_date, currency, make_timestamp(epoch_us(q.fetched_at)) AS fetched_at,
    CASE WHEN NOT isnan(open_rate) THEN open_rate END AS open_rate,
    CASE WHEN NOT isnan(high_rate) THEN high_rate END AS high_rate,
    CASE WHEN NOT isnan(low_rate) THEN low_rate END AS low_rate,
    CASE WHEN NOT isnan(close_rate) THEN close_rate END AS close_rate,
    count(DISTINCT q.fetched_at) OVER (PARTITION BY ticker, quote_date) AS n_fetches
FROM fx_quotes AS q JOIN ticker_map USING (ticker)
WHERE quote_date >= DATE '2020-01-01' AND quote_date < DATE '2025-12-31'
QUALIFY row_number() OVER (PARTITION BY ticker, quote_date ORDER BY q.fetched_at DESC) = 1
