WITH respelled AS (
    SELECT * REPLACE (regexp_replace(
        release_date,
        '^(\d{4})' || repeat('[-/.:T ]?(\d\d)', 5),
        '\1-\2-\3T\4:\5:\6'
    ) AS release_date)
    FROM ${core_cells}
), cleaned AS (
    SELECT coalesce(country, source_file) AS source, tender_value_currency, unnest(${parsed_columns})
    FROM respelled LEFT JOIN source_legend USING (source_file)
), kept AS (
    SELECT source, amount / nullif(rate_units_per_usd, 0) AS value_usd
    FROM (SELECT *, CAST(date_trunc('month', released_at) AS DATE) AS month FROM cleaned)
    JOIN ${stored_rates} USING (currency, month)
    WHERE is_match AND value_usd > 100 AND value_usd < 10000
)
SELECT 'missing_currency' AS section, unnest(['before', 'after']) AS item,
    unnest([count(*) - count(tender_value_currency), count(*) - count(currency)]) AS n
FROM cleaned
UNION ALL BY NAME
SELECT 'count' AS section, source AS item, count(*) AS n FROM cleaned GROUP BY source
UNION ALL BY NAME
SELECT 'mean' AS section, source AS item, count(*) AS n, avg(value_usd) AS value_usd
FROM kept GROUP BY source
UNION ALL BY NAME
SELECT 'summary' AS section, count(*) AS n,
    unnest(['mean_value', 'min_value', 'q1', 'median', 'q3', 'max_value']) AS item,
    unnest([avg(value_usd)] || quantile_cont(value_usd, [0, 0.25, 0.5, 0.75, 1])) AS value_usd
FROM kept
UNION ALL BY NAME
SELECT 'histogram' AS section, CAST(bin AS VARCHAR) AS item, n_values AS n, lower_edge, upper_edge
FROM ${tidy_bins}
