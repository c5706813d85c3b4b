WITH spans AS (
    SELECT ticker, quote_date AS last_quoted,
        lead(quote_date) OVER (PARTITION BY ticker ORDER BY quote_date) AS next_quoted
    FROM ${standing_closes}
    WHERE close_rate IS NOT NULL
)
SELECT *, CAST(len(list_filter(
    range(last_quoted + 1, next_quoted, INTERVAL 1 DAY), lambda skipped: isodow(skipped) <= 5
)) AS INTEGER) AS n_weekdays
FROM spans
WHERE n_weekdays > 0
