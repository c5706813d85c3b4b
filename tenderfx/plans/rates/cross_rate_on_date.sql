SELECT row_id, base_currency, dest_currency, quote_date, rate
FROM (
    SELECT row_id, currency AS base_currency, 'EUR' AS dest_currency,
        CAST(released_at AS DATE) AS quote_date
    FROM ${cleaned_tenders}
)
LEFT JOIN ${cross_rates_daily} USING (base_currency, dest_currency, quote_date)
