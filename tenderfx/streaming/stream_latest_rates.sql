SELECT ticker, currency, quote_date, make_timestamp(epoch_us(q.fetched_at)) AS fetched_at, close_rate
FROM fx_quotes AS q JOIN ticker_map USING (ticker)
WHERE isfinite(close_rate) AND close_rate > 0
QUALIFY row_number() OVER (PARTITION BY ticker ORDER BY quote_date DESC, q.fetched_at DESC) = 1
