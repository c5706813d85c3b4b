SELECT DISTINCT currency, month
FROM ${cleaned_tenders}
WHERE currency IS NOT NULL AND month IS NOT NULL
