SELECT t.currency, month,
    CASE WHEN t.currency NOT IN (SELECT currency FROM monthly_rates) THEN 'unknown_currency'
         WHEN rate_month IS NULL THEN 'month_absent'
         ELSE 'unusable_rate' END AS reason,
    count(*) AS n_tenders, sum(amount) AS total_amount
FROM ${cleaned_tenders} AS t
LEFT JOIN monthly_rates AS r ON r.currency = t.currency AND rate_month = month
WHERE t.currency IS NOT NULL AND month IS NOT NULL
    AND (coalesce(rate_units_per_usd, 0) = 0 OR isnan(rate_units_per_usd))
GROUP BY t.currency, month, reason
