SELECT row_id, source, month, currency, amount, rate_units_per_usd, value_usd FROM ${kept_furniture}
