SELECT row_id, source, currency, month, amount, rate, amount * rate AS value_eur
FROM ${cleaned_tenders}
LEFT JOIN ${cross_rates_daily}
    ON base_currency = currency AND dest_currency = 'EUR' AND quote_date = month
WHERE is_match
