WITH asked AS (
    SELECT request_id, nullif(base_currency, '') AS currency, nullif(request_date, '') AS month,
        CASE WHEN request_date >= '0001'
            AND regexp_matches(request_date, '^\d{4}-\d\d($|-\d\d($|[T ]))')
        THEN TRY_CAST(left(request_date || '-01', 10) AS DATE) END AS rate_date
    FROM rate_requests
)
SELECT request_id, currency AS tender_value_currency, month, rate_date, rate
FROM asked
LEFT JOIN (SELECT * FROM ${cross_rates_daily} WHERE dest_currency = 'EUR')
    ON base_currency = currency AND quote_date = rate_date
