-- The standing closes of the period under study.
SELECT * FROM ${standing_closes}
WHERE quote_date >= DATE '2020-01-01' AND quote_date < DATE '2025-12-31'
