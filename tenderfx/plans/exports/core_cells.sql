WITH records AS (
    SELECT file_id, file_name,
        list_transform(lines[1], lambda name: lower(name)) AS header,
        unnest(lines[2:]) AS cells
    FROM ${split_exports}
), picked AS (
    SELECT file_id, file_name,
        list_transform(
            ['_link', 'ocid', 'date', 'tender_title', 'tender_description', 'tender_value_amount',
             'tender_value_currency', 'tender_minvalue_currency', 'planning_budget_amount_currency',
             'tender_numberoftenderers'],
            lambda name: CASE WHEN list_contains(header, name)
                THEN nullif(coalesce(cells[list_position(header, name)], ''), 'NA') END
        ) AS wanted
    FROM records
    WHERE len(cells) <= len(header)
)
SELECT file_id, file_name AS source_file,
    wanted[1] AS x_link, wanted[2] AS ocid, wanted[3] AS release_date, wanted[4] AS tender_title,
    wanted[5] AS tender_description, wanted[6] AS tender_value_amount,
    wanted[7] AS tender_value_currency, wanted[8] AS tender_minvalue_currency,
    wanted[9] AS planning_budget_amount_currency, wanted[10] AS tender_numberoftenderers
FROM picked
