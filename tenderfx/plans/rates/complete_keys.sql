SELECT currency, month
FROM ${cleaned_tenders}
WHERE is_match AND currency IS NOT NULL AND month IS NOT NULL
