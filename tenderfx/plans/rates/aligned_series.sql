-- The chosen series of the relation named closes, on the common calendar.
WITH mapped AS (
    SELECT * FROM closes JOIN ticker_map USING (ticker) WHERE ticker_role IN ('primary', 'fallback')
), chosen AS (
    SELECT currency, max(ticker_role) AS ticker_role FROM mapped GROUP BY currency
), calendar AS (
    SELECT DISTINCT quote_date FROM mapped WHERE ticker_role = (SELECT max(ticker_role) FROM mapped)
)
SELECT quote_date, currency, close_rate AS rate_units_per_usd, ticker_role AS origin
FROM (SELECT *, unnest((SELECT list(quote_date) FROM calendar)) AS quote_date FROM chosen)
LEFT JOIN mapped USING (quote_date, currency, ticker_role)
