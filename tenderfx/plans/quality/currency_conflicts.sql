WITH listed AS (
    SELECT row_id, source_file, list_filter(
        [tender_value_currency, tender_minvalue_currency, planning_budget_amount_currency],
        lambda code: code IS NOT NULL
    ) AS codes
    FROM tenders
)
SELECT row_id, source_file, codes[1] AS currency,
    list_filter(codes, lambda code: code <> codes[1])[1] AS other_currency,
    CASE WHEN list_unique(list_transform(codes, lambda code: nullif(upper(trim(code, ' ')), ''))) <= 1
         THEN 'spelling' ELSE 'different' END AS kind
FROM listed
WHERE list_unique(codes) > 1
