SELECT source, count(*) AS n_rows, count(*) FILTER (is_match) AS n_furniture,
    count(*) FILTER (is_match AND status = 'no_date') AS n_no_date,
    count(*) FILTER (is_match AND status = 'no_currency') AS n_no_currency,
    count(*) FILTER (is_match AND status = 'no_amount') AS n_no_amount,
    count(*) FILTER (is_match AND status = 'no_rate') AS n_no_rate,
    count(*) FILTER (is_match AND value_usd <= 100) AS n_too_low,
    count(*) FILTER (is_match AND value_usd >= 10000) AS n_too_high,
    count(*) FILTER (is_match AND value_usd > 100 AND value_usd < 10000) AS n_kept
FROM ${valued_tenders}
GROUP BY source
