WITH usable AS (
    SELECT currency, rate_month, rate_units_per_usd AS rate
    FROM monthly_rates
    WHERE isfinite(rate_units_per_usd) AND rate_units_per_usd > 0
)
SELECT row_id, t.currency, month,
    a.rate + (b.rate - a.rate) * (month - a.rate_month) / (b.rate_month - a.rate_month)
        AS estimated_rate,
    amount / estimated_rate AS value_usd
FROM (SELECT row_id, currency, month, amount FROM ${valued_tenders} WHERE status = 'no_rate') AS t
ASOF JOIN usable AS a ON a.currency = t.currency AND month > a.rate_month
ASOF JOIN usable AS b ON b.currency = t.currency AND month < b.rate_month
