SELECT value_usd, n_tenderers, count(*) AS n_points
FROM ${valued_tenders}
WHERE value_usd IS NOT NULL AND n_tenderers IS NOT NULL
GROUP BY ALL
