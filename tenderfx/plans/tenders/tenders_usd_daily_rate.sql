SELECT row_id, currency, quote_date, rate AS rate_units_per_usd, amount / rate AS value_usd
FROM (SELECT *, CAST(released_at AS DATE) AS release_day FROM ${cleaned_tenders})
LEFT JOIN (SELECT * FROM ${cross_rates_daily} WHERE base_currency = 'USD')
    ON dest_currency = currency AND quote_date BETWEEN release_day - 7 AND release_day
QUALIFY row_number() OVER (PARTITION BY row_id ORDER BY quote_date DESC) = 1
