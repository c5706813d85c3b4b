SELECT ticker, CAST(date_trunc('month', quote_date) AS DATE) AS month,
    count(*) AS n_days, count(local_median) AS n_spikes, avg(close_rate) AS plain_mean,
    avg(close_rate) FILTER (local_median IS NULL) AS despiked_mean,
    plain_mean / despiked_mean AS distortion
FROM ${standing_closes} LEFT JOIN ${quote_spikes} USING (ticker, quote_date, close_rate)
WHERE isfinite(close_rate)
GROUP BY ticker, month
