-- What cleaning derives from a row's text cells.
{
    'amount': list_transform([tender_value_amount], lambda cell: ${number_in_cell})[1],
    'released_at': ${release_time},
    'currency': coalesce(
        tender_value_currency, tender_minvalue_currency, planning_budget_amount_currency
    ),
    'is_match': contains(lower(concat(tender_title, ' ', tender_description)), 'furniture')
}
