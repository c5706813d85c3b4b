SELECT source, count(*) AS n_tenders, avg(value_usd) AS mean_value_usd
FROM ${valued_tenders}
WHERE value_usd IS NOT NULL
GROUP BY source
