SELECT tender_value_currency, month, rate
FROM ${rate_requests_export}
LEFT JOIN ${cross_rates_daily}
    ON base_currency = tender_value_currency AND dest_currency = 'EUR' AND quote_date = month
