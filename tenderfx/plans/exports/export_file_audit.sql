WITH findings AS (
    SELECT file_id,
        CAST(len(lines[1]) AS INTEGER) AS n_columns,
        len(lines) - 1 AS n_records,
        len(list_filter(lines, lambda cells: len(cells) < len(lines[1]))) AS n_short,
        len(list_filter(lines, lambda cells: len(cells) > len(lines[1]))) AS n_surplus,
        coalesce(array_to_string(list_filter(
            ['date', 'planning_budget_amount_currency', 'tender_description',
             'tender_minvalue_currency', 'tender_title', 'tender_value_amount',
             'tender_value_currency'],
            lambda needed: needed NOT IN list_transform(lines[1], lambda name: lower(name))
        ), ','), '') AS missing_columns
    FROM ${split_exports}
    WHERE len(lines) > 0
)
SELECT file_id,
    CASE WHEN NOT ends_with(file_name, 'main.csv') THEN 'ignored'
         WHEN n_columns IS NULL THEN 'empty'
         ELSE 'read' END AS status,
    n_columns, n_records, n_short, n_surplus, missing_columns
FROM tender_files LEFT JOIN findings USING (file_id)
