SELECT row_id, ocid, lag(row_id) OVER process AS previous_row_id, currency,
    lag(amount) OVER process AS previous_amount, amount, amount / previous_amount AS ratio
FROM ${cleaned_tenders}
WHERE ocid <> '' AND released_at IS NOT NULL AND currency IS NOT NULL AND amount > 0
WINDOW process AS (PARTITION BY source_file, ocid ORDER BY released_at, loaded_at, row_id)
QUALIFY currency = lag(currency) OVER process AND amount <> previous_amount
