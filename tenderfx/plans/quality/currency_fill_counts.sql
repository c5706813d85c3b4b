SELECT source_file, count(*) AS n_rows,
    count(*) - count(tender_value_currency) AS n_missing_before,
    count(tender_minvalue_currency) FILTER (tender_value_currency IS NULL) AS n_from_minvalue,
    count(planning_budget_amount_currency)
        FILTER (coalesce(tender_value_currency, tender_minvalue_currency) IS NULL) AS n_from_budget,
    count(*) - count(currency) AS n_missing_after
FROM ${cleaned_tenders}
GROUP BY source_file
