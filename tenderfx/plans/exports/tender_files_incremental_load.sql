WITH decided AS (
    SELECT file_id,
        first_value(file_id) OVER (
            PARTITION BY file_name, csv_text ORDER BY delivered_at, file_id
        ) AS original,
        CASE WHEN NOT ends_with(file_name, 'main.csv') THEN 'ignored'
             WHEN original <> file_id THEN 'duplicate'
             ELSE 'loaded' END AS action
    FROM tender_files
), counted AS (
    SELECT file_id, count(*) AS n_records FROM ${core_cells} GROUP BY file_id
)
SELECT file_id, action,
    CASE WHEN action = 'duplicate' THEN original END AS duplicate_of,
    CASE WHEN action = 'loaded' THEN coalesce(n_records, 0) ELSE 0 END AS n_added
FROM decided LEFT JOIN counted USING (file_id)
