WITH numbered AS (
    SELECT *,
        row_number() OVER (PARTITION BY ticker ORDER BY quote_date)
        - row_number() OVER (PARTITION BY ticker, close_rate ORDER BY quote_date) AS run
    FROM ${standing_closes}
    WHERE close_rate IS NOT NULL
)
SELECT ticker, min(quote_date) AS first_date, max(quote_date) AS last_date, count(*) AS n_days,
    close_rate
FROM numbered
GROUP BY ticker, close_rate, run
HAVING count(*) >= 2
