WITH valued AS (
    SELECT source, value_usd AS old_value, amount / nullif(r.rate_units_per_usd, 0) AS new_value
    FROM ${valued_tenders} AS t
    LEFT JOIN ${monthly_rates_upsert} AS r ON r.currency = t.currency AND r.rate_month = t.month
    WHERE is_match
), kept AS (
    SELECT source,
        CASE WHEN old_value > 100 AND old_value < 10000 THEN old_value END AS old_kept,
        CASE WHEN new_value > 100 AND new_value < 10000 THEN new_value END AS new_kept
    FROM valued
)
SELECT source, count(old_kept) AS n_before, count(new_kept) AS n_after,
    count(*) - count(old_kept) AS n_entered, count(*) - count(new_kept) AS n_left,
    avg(old_kept) AS mean_before, avg(new_kept) AS mean_after
FROM kept
WHERE coalesce(old_kept, new_kept) IS NOT NULL
GROUP BY source
