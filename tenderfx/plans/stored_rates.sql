-- The stored monthly rates, with NaN as null.
SELECT currency, rate_month AS month,
    CASE WHEN NOT isnan(rate_units_per_usd) THEN rate_units_per_usd END AS rate_units_per_usd
FROM monthly_rates
