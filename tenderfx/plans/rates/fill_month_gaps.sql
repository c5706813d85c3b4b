WITH daily AS ${merge_fallback_series}
SELECT currency, date AS month, rate_units_per_usd FROM ${gapless_means}
