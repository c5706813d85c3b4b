WITH latest AS (
    SELECT * FROM ${valued_tenders}
    QUALIFY coalesce(ocid, '') = '' OR row_number() OVER (
        PARTITION BY source_file, ocid
        ORDER BY released_at DESC NULLS LAST, loaded_at DESC, row_id DESC
    ) = 1
)
SELECT source, count(*) AS n_processes, avg(value_usd) AS mean_value_usd
FROM latest
WHERE is_match AND value_usd > 100 AND value_usd < 10000
GROUP BY source
