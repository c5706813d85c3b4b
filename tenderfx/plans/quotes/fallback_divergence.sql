WITH usable AS (
    SELECT * FROM ${standing_closes} JOIN ticker_map USING (ticker)
    WHERE isfinite(close_rate) AND close_rate > 0
), gaps AS (
    SELECT currency, quote_date, abs(p.close_rate - f.close_rate) / p.close_rate AS gap
    FROM usable AS p JOIN usable AS f USING (currency, quote_date)
    WHERE p.ticker_role = 'primary' AND f.ticker_role = 'fallback'
)
SELECT currency, CAST(date_trunc('month', quote_date) AS DATE) AS month,
    count(*) AS n_days, avg(gap) AS mean_gap, max(gap) AS max_gap
FROM gaps
GROUP BY ALL
