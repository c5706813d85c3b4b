SELECT source_file, CAST(date_trunc('week', arrived_at) AS DATE) AS week_start, count(*) AS n_rows,
    count(*) - count(released_at) AS n_undated, count(*) - count(amount) AS n_no_amount,
    count(*) FILTER (released_at + INTERVAL 720 HOUR < arrived_at) AS n_late
FROM (SELECT *, make_timestamp(epoch_us(loaded_at)) AS arrived_at FROM ${cleaned_tenders})
GROUP BY ALL
