WITH headers AS (
    SELECT file_id, file_name, lines[1] AS header,
        lag(lines[1]) OVER (PARTITION BY file_name ORDER BY delivered_at, file_id) AS earlier
    FROM ${split_exports}
    WHERE len(lines) > 0
), compared AS (
    SELECT file_id, column_name, file_name,
        CASE WHEN earlier IS NULL THEN 'first'
             WHEN NOT list_contains(earlier, column_name) THEN 'added'
             WHEN NOT list_contains(header, column_name) THEN 'removed' END AS change
    FROM (SELECT *, unnest(list_distinct(list_concat(header, earlier))) AS column_name FROM headers)
)
SELECT * FROM compared WHERE change IS NOT NULL
