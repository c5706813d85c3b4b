-- Every cell of every dated day of every download, with its column's header.
SELECT download_id, entry.quote_date AS quote_date, column_tickers IS NOT NULL AS is_nested,
    column_labels[n] AS label, column_tickers[n] AS header_ticker,
    nullif(entry.cells[n], CAST('NaN' AS DOUBLE)) AS cell
FROM (
    SELECT *, generate_subscripts(column_labels, 1) AS n
    FROM (SELECT * EXCLUDE (day_rows), unnest(day_rows) AS entry FROM quote_panels)
)
WHERE entry.quote_date IS NOT NULL
