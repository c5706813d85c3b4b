WITH titled AS (
    SELECT *, trim(regexp_replace(lower(tender_title), '[[:space:]]+', ' ', 'g'), ' ') AS title
    FROM ${cleaned_tenders}
)
SELECT row_id, source, min(row_id) OVER alike AS first_row_id,
    count(DISTINCT source_file) OVER alike AS n_files
FROM titled
WHERE title <> '' AND released_at IS NOT NULL AND currency IS NOT NULL AND amount IS NOT NULL
WINDOW alike AS (PARTITION BY source, CAST(released_at AS DATE), currency, amount, title)
QUALIFY n_files > 1
