SELECT currency, CAST(date_trunc('month', quote_date) AS DATE) AS month,
    avg(rate_units_per_usd) AS rate_units_per_usd
FROM ${merge_fallback_series}
GROUP BY ALL
