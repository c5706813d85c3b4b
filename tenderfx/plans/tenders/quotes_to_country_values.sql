SELECT source, count(*) AS n_tenders, avg(value_usd) AS mean_value_usd
FROM (
    SELECT source, amount / nullif(rate_units_per_usd, 0) AS value_usd
    FROM ${cleaned_tenders} AS t
    JOIN ${monthly_fx_table} AS r ON r.currency = t.currency AND r.date = t.month
    WHERE is_match
)
WHERE value_usd > 100 AND value_usd < 10000
GROUP BY source
