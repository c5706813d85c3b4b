WITH asked AS (
    SELECT DISTINCT request_id, base_currency, dest_currency,
        CASE WHEN r.request_date IS NULL THEN latest.quote_date ELSE request_day END AS wanted_day,
        base_currency IS NULL OR dest_currency IS NULL
            OR (r.request_date IS NOT NULL AND request_day IS NULL) AS is_bad
    FROM rate_requests AS r
    JOIN (SELECT DISTINCT * FROM ${parse_date_key}) USING (request_id)
    LEFT JOIN ${latest_cross_rates} AS latest USING (base_currency, dest_currency)
)
SELECT request_id,
    CASE WHEN is_bad THEN 'bad_request' WHEN rate IS NULL THEN 'no_rate' ELSE 'resolved' END AS status,
    quote_date, rate
FROM asked
LEFT JOIN (SELECT *, quote_date AS wanted_day FROM ${cross_rates_daily})
    USING (base_currency, dest_currency, wanted_day)
