WITH totals AS (
    SELECT source, month, count(*) AS n, sum(value_usd) AS total
    FROM ${valued_tenders}
    WHERE value_usd > 0
    GROUP BY ALL
), grid AS (
    SELECT source,
        CAST(unnest(generate_series(min(month), max(month), INTERVAL 1 MONTH)) AS DATE) AS month
    FROM totals
    GROUP BY source
)
SELECT source, month, coalesce(n, 0) AS n_tenders, coalesce(total, 0) AS total_usd,
    sum(total) OVER last_year / sum(n) OVER last_year AS trailing_mean_usd
FROM grid LEFT JOIN totals USING (source, month)
WINDOW last_year AS (PARTITION BY source ORDER BY month ROWS 11 PRECEDING)
