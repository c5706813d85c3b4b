-- One box plot per source of the relation named plotted.
SELECT source, count(*) AS n_values, min(value_usd) FILTER (side IS NULL) AS lower_whisker,
    lower_hinge, median, upper_hinge, max(value_usd) FILTER (side IS NULL) AS upper_whisker,
    count(side) AS n_outliers
FROM ${boxed_values}
GROUP BY ALL
