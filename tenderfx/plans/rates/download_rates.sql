-- The monthly rates that the wide downloads give, without the dollar.
WITH closes AS (
    SELECT ticker, quote_date, close_rate
    FROM (${extract_close_nested} UNION ALL ${extract_close_flat})
    JOIN quote_panels USING (download_id)
    WHERE quote_date >= DATE '2020-01-01' AND quote_date < DATE '2025-12-31'
    QUALIFY row_number() OVER (
        PARTITION BY ticker, quote_date
        ORDER BY fetched_at DESC, download_id DESC, close_rate DESC NULLS LAST
    ) = 1
), daily AS (SELECT * FROM ${aligned_series} WHERE currency <> 'USD')
SELECT * FROM ${gapless_means}
