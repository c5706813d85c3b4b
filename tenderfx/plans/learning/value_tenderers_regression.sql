SELECT source, count(*) AS n_points,
    CASE WHEN min(x) < max(x) THEN regr_slope(y, x) END AS slope,
    CASE WHEN min(x) < max(x) THEN regr_intercept(y, x) END AS intercept,
    CASE WHEN min(x) < max(x) AND min(y) < max(y) THEN corr(y, x) END AS correlation
FROM (SELECT source, ln(value_usd) AS x, n_tenderers AS y FROM ${kept_furniture})
WHERE y IS NOT NULL
GROUP BY source
