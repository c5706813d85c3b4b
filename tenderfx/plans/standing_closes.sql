-- The close of each ticker and day according to its latest fetch.
SELECT ticker, quote_date, CASE WHEN NOT isnan(close_rate) THEN close_rate END AS close_rate
FROM fx_quotes
QUALIFY row_number() OVER (PARTITION BY ticker, quote_date ORDER BY fetched_at DESC) = 1
