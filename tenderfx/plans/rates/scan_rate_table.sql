SELECT date AS month, currency, rate_units_per_usd FROM ${download_rates}
