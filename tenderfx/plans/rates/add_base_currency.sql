WITH mapped AS (
    SELECT quote_date, currency, close_rate AS rate_units_per_usd, ticker_role AS origin
    FROM ${study_closes} JOIN ticker_map USING (ticker)
    WHERE ticker_role = 'primary'
)
SELECT * FROM mapped WHERE currency <> 'USD'
UNION ALL
SELECT DISTINCT quote_date, 'USD', 1, 'base' FROM mapped
