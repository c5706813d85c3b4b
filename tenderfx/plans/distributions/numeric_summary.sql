SELECT count(value_usd) AS n_values, min(value_usd) AS min_value,
    quantile_cont(value_usd, 0.25) AS q1, median(value_usd) AS median,
    avg(value_usd) AS mean_value, quantile_cont(value_usd, 0.75) AS q3,
    max(value_usd) AS max_value, count(*) - count(value_usd) AS n_missing
FROM ${valued_tenders}
