SELECT currency, month, rate
FROM ${write_rate_requests}
LEFT JOIN ${cross_rates_daily}
    ON base_currency = currency AND dest_currency = 'EUR' AND quote_date = month
