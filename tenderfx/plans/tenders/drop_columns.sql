SELECT * EXCLUDE (
    loaded_at, tender_minvalue_currency, planning_budget_amount_currency, tender_numberoftenderers
)
FROM tenders
