SELECT count(*) - count(tender_value_currency) AS n_missing_before,
    count(*) - count(currency) AS n_missing_after
FROM ${cleaned_tenders}
