SELECT source, coalesce(nullif(lower(trim(tender_procurementmethod, ' ')), ''), 'unknown') AS method,
    count(*) AS n_tenders, avg(n_tenderers) AS mean_tenderers,
    count(*) FILTER (n_tenderers = 1) / count(*) AS single_bid_share,
    median(value_usd) FILTER (value_usd > 0) AS median_value_usd
FROM ${valued_tenders}
WHERE n_tenderers >= 1
GROUP BY ALL
