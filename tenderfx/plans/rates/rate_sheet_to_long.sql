SELECT rate_month AS date, upper(name) AS currency, rate_units_per_usd
FROM rate_sheet
UNPIVOT INCLUDE NULLS (rate_units_per_usd FOR name IN (COLUMNS(* EXCLUDE (rate_month))))
