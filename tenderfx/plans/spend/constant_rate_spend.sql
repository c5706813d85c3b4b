WITH base AS (
    SELECT currency, avg(rate_units_per_usd) AS base_rate
    FROM monthly_rates
    WHERE year(rate_month) = 2020 AND isfinite(rate_units_per_usd) AND rate_units_per_usd > 0
    GROUP BY currency
)
SELECT source, CAST(year(month) AS INTEGER) AS year, count(*) AS n_tenders,
    sum(value_usd) AS total_usd, sum(amount / base_rate) AS constant_usd
FROM ${valued_tenders} JOIN base USING (currency)
WHERE value_usd > 0
GROUP BY ALL
