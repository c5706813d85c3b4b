WITH repaired AS (
    SELECT row_id, source_file, month, amount, currency AS written_currency,
        list_filter(
            list_transform(
                [tender_value_currency, tender_minvalue_currency, planning_budget_amount_currency],
                lambda cell: upper(trim(cell, ' '))
            ),
            lambda code: code <> ''
        )[1] AS currency
    FROM ${cleaned_tenders}
)
SELECT row_id, source_file, written_currency, currency,
    amount / nullif(rate_units_per_usd, 0) AS value_usd
FROM repaired LEFT JOIN ${stored_rates} USING (currency, month)
WHERE currency <> written_currency
