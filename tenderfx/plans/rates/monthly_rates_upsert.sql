SELECT coalesce(s.currency, f.currency) AS currency, coalesce(s.rate_month, f.date) AS rate_month,
    coalesce(f.rate_units_per_usd, s.rate_units_per_usd) AS rate_units_per_usd,
    CASE WHEN s.currency IS NULL THEN 'inserted'
         WHEN f.rate_units_per_usd IS NOT NULL THEN 'updated'
         ELSE 'kept' END AS action
FROM monthly_rates AS s
FULL JOIN ${monthly_fx_table} AS f ON f.currency = s.currency AND f.date = s.rate_month
