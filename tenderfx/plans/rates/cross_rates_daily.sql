WITH chosen AS (
    SELECT currency,
        arg_min(ticker, list_position(['primary', 'fallback', 'extra'], ticker_role)) AS ticker
    FROM ticker_map
    WHERE currency <> 'USD' AND ticker IN (SELECT ticker FROM fx_quotes)
    GROUP BY currency
), quoted AS (
    SELECT quote_date, currency, close_rate
    FROM ${standing_closes} JOIN chosen USING (ticker)
    WHERE isfinite(close_rate) AND close_rate > 0
), legs AS (
    SELECT * FROM quoted UNION ALL SELECT DISTINCT quote_date, 'USD', 1 FROM quoted
)
SELECT quote_date, b.currency AS base_currency, d.currency AS dest_currency,
    d.close_rate / b.close_rate AS rate
FROM legs AS b JOIN legs AS d USING (quote_date)
