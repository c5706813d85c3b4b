SELECT ticker, quote_date, close_rate,
    median(close_rate) OVER (
        PARTITION BY ticker ORDER BY quote_date ROWS BETWEEN 5 PRECEDING AND 5 FOLLOWING
    ) AS local_median
FROM ${standing_closes}
WHERE isfinite(close_rate)
QUALIFY close_rate <= 0 OR close_rate > 2 * local_median OR close_rate < local_median / 2
