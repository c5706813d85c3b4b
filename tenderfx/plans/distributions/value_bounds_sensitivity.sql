WITH lower_bounds AS (
    SELECT source, value_usd, CAST(unnest([10, 100, 1000]) AS DOUBLE) AS min_usd
    FROM ${valued_tenders}
    WHERE is_match AND status = 'converted'
), both_bounds AS (
    SELECT *, CAST(unnest([5000, 10000, 100000, 1000000]) AS DOUBLE) AS max_usd FROM lower_bounds
)
SELECT source, min_usd, max_usd,
    count(*) FILTER (value_usd > min_usd AND value_usd < max_usd) AS n_tenders,
    n_tenders / count(*) AS kept_share,
    avg(value_usd) FILTER (value_usd > min_usd AND value_usd < max_usd) AS mean_value_usd
FROM both_bounds
GROUP BY source, min_usd, max_usd
