WITH days AS (
    SELECT *, CAST(date_trunc('month', quote_date) AS DATE) AS month,
        ln(close_rate / lag(close_rate) OVER (PARTITION BY ticker, month ORDER BY quote_date)) AS move
    FROM ${standing_closes}
    WHERE isfinite(close_rate) AND close_rate > 0
)
SELECT ticker, month, count(*) AS n_days, avg(close_rate) AS mean_close,
    median(close_rate) AS median_close, min(close_rate) AS min_close, max(close_rate) AS max_close,
    arg_max(close_rate, quote_date) AS last_close, sqrt(avg(move * move)) AS volatility
FROM days
GROUP BY ticker, month
