SELECT * REPLACE (make_timestamp(epoch_us(fetched_at)) AS fetched_at)
FROM fx_quotes
WHERE ticker IN (SELECT ticker FROM ticker_map)
    AND quote_date >= DATE '2020-01-01' AND quote_date < DATE '2025-12-31'
