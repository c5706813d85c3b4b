WITH waits AS (
    SELECT source, (
        floor(epoch(min(released_at) FILTER (release_tag = 'award')))
        - floor(epoch(min(released_at) FILTER (release_tag = 'tender')))
    ) / 86400 AS n_days
    FROM ${cleaned_tenders}
    WHERE ocid <> ''
    GROUP BY source, source_file, ocid
)
SELECT source, count(*) AS n_processes, median(n_days) AS median_days,
    quantile_cont(n_days, 0.9) AS p90_days
FROM waits
WHERE n_days >= 0
GROUP BY source
