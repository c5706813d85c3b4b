SELECT DISTINCT base_currency AS currency, CAST(date_trunc('month', request_day) AS DATE) AS month
FROM rate_requests JOIN (SELECT DISTINCT * FROM ${parse_date_key}) USING (request_id)
WHERE base_currency IS NOT NULL AND request_day IS NOT NULL
