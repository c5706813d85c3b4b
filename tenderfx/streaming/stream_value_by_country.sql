SELECT source, count(*) AS n_tenders, avg(value_usd) AS mean_value_usd,
    min(value_usd) AS min_value_usd, max(value_usd) AS max_value_usd
FROM ${kept_furniture}
GROUP BY source
