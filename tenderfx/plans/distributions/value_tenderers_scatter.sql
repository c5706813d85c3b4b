SELECT source, value_usd, n_tenderers, count(*) AS n_points
FROM ${kept_furniture}
WHERE n_tenderers IS NOT NULL
GROUP BY ALL
