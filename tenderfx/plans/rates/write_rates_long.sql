SELECT month AS date, currency, rate_units_per_usd FROM ${fill_month_gaps}
