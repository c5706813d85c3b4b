-- Every cleaned tender with its dollar value, or the reason why it has none.
SELECT *,
    amount / nullif(rate_units_per_usd, 0) AS value_usd,
    CASE WHEN month IS NULL THEN 'no_date'
         WHEN currency IS NULL THEN 'no_currency'
         WHEN amount IS NULL THEN 'no_amount'
         WHEN coalesce(rate_units_per_usd, 0) = 0 THEN 'no_rate'
         ELSE 'converted' END AS status
FROM ${cleaned_tenders} LEFT JOIN ${stored_rates} USING (currency, month)
