WITH wanted AS (
    SELECT download_id,
        unnest((SELECT list(ticker) FROM ticker_map WHERE ticker_role = 'primary')) AS ticker
    FROM quote_panels
)
SELECT download_id, p.currency, f.ticker AS fallback_ticker
FROM wanted
ANTI JOIN (${extract_close_nested} UNION ALL ${extract_close_flat}) USING (download_id, ticker)
JOIN ticker_map AS p USING (ticker)
LEFT JOIN ticker_map AS f ON f.currency = p.currency AND f.ticker_role = 'fallback'
