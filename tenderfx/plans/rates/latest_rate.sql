SELECT * FROM ${latest_cross_rates} WHERE base_currency = 'USD'
