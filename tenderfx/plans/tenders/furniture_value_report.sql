SELECT source, totals.n_tenders AS n_all_tenders,
    count(*) AS n_tenders, avg(value_usd) AS mean_value_usd
FROM ${kept_furniture} JOIN ${count_by_source} AS totals USING (source)
GROUP BY source, totals.n_tenders
