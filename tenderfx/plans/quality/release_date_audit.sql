SELECT source_file, count(*) AS n_rows,
    count(*) FILTER (coalesce(release_date, '') = '') AS n_missing,
    count(*) FILTER (release_date <> '' AND released_at IS NULL) AS n_unreadable,
    count(*) FILTER (strftime(released_at, '%Y-%m') <> left(release_date, 7)) AS n_month_shifted,
    count(*) FILTER (epoch_us(released_at) > epoch_us(loaded_at)) AS n_future,
    count(*) FILTER (epoch_us(released_at + INTERVAL 720 HOUR) < epoch_us(loaded_at)) AS n_late
FROM ${cleaned_tenders}
GROUP BY source_file
