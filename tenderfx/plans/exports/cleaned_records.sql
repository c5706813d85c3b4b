-- Every accepted export record with its parsed values and its country.
SELECT *,
    coalesce(country, source_file) AS source,
    CAST(date_trunc('month', released_at) AS DATE) AS month
FROM (SELECT *, unnest(${parsed_columns}) FROM ${core_cells})
LEFT JOIN source_legend USING (source_file)
