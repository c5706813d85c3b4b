SELECT currency, date AS month, rate_units_per_usd FROM ${monthly_fx_table} ORDER BY currency, month
