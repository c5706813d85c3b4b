WITH suspects AS (
    SELECT *, median(rate_units_per_usd) OVER (
        PARTITION BY currency ORDER BY month ROWS BETWEEN 5 PRECEDING AND 5 FOLLOWING
    ) AS local_median
    FROM ${stored_rates}
    WHERE isfinite(rate_units_per_usd) AND rate_units_per_usd <> 0
    QUALIFY rate_units_per_usd < greatest(local_median / 2, 0) OR rate_units_per_usd > 2 * local_median
)
SELECT currency, month, rate_units_per_usd, local_median, count(*) AS n_tenders,
    sum(amount / rate_units_per_usd) AS total_usd,
    sum(amount / nullif(local_median, 0)) AS total_usd_at_median
FROM ${cleaned_tenders} JOIN suspects USING (currency, month)
GROUP BY ALL
