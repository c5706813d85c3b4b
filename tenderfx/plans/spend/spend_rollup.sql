WITH spending AS (
    SELECT source, CAST(year(month) AS INTEGER) AS year, value_usd, is_match,
        coalesce(nullif(tender_mainprocurementcategory, ''), 'unknown') AS category
    FROM ${valued_tenders}
    WHERE value_usd > 0
)
SELECT CAST(grouping(source) + grouping(year) + grouping(category) AS INTEGER) AS level,
    source, year, category, count(*) AS n_tenders, sum(value_usd) AS total_usd,
    avg(value_usd) AS mean_value_usd,
    coalesce(sum(value_usd) FILTER (is_match), 0) / sum(value_usd) AS furniture_share
FROM spending
GROUP BY ROLLUP (source, year, category)
HAVING count(*) > 0
