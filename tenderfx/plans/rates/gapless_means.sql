-- The monthly means of the relation named daily, for every month from its first to its last.
WITH means AS (
    SELECT CAST(date_trunc('month', quote_date) AS DATE) AS date, currency,
        avg(rate_units_per_usd) AS rate_units_per_usd
    FROM daily
    GROUP BY ALL
), grid AS (
    SELECT currency, CAST(unnest((
        SELECT generate_series(min(date), max(date), INTERVAL 1 MONTH) FROM means
    )) AS DATE) AS date
    FROM (SELECT DISTINCT currency FROM means)
)
SELECT date, currency, rate_units_per_usd FROM grid LEFT JOIN means USING (date, currency)
