SELECT base_currency, dest_currency, quote_date, rate
FROM ${cross_rates_daily}
QUALIFY row_number() OVER (PARTITION BY base_currency, dest_currency ORDER BY quote_date DESC) = 1
