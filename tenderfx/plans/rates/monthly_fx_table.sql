WITH daily AS ${daily_rate_series}
SELECT * FROM ${gapless_means}
