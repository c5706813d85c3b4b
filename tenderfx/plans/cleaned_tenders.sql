-- Every tender with its parsed values and its country.
SELECT *,
    coalesce(country, source_file) AS source,
    CAST(date_trunc('month', released_at) AS DATE) AS month,
    list_transform([x_link], lambda cell: ${number_in_cell})[1] AS link,
    list_transform([tender_numberoftenderers], lambda cell: ${number_in_cell})[1] AS n_tenderers
FROM (SELECT *, unnest(${parsed_columns}) FROM tenders)
LEFT JOIN source_legend USING (source_file)
