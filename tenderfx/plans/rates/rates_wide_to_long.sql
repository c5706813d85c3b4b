SELECT month, currency, rate_units_per_usd FROM ${sort_rates}
