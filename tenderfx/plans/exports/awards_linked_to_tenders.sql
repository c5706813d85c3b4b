WITH records AS (
    SELECT file_id, list_transform(lines[1], lambda name: lower(name)) AS header,
        unnest(lines[2:]) AS cells
    FROM ${split_files}
    WHERE ends_with(file_name, 'awards.csv')
), awards AS (
    SELECT file_id,
        list_transform(
            ['_link', '_link_main', 'value_amount', 'value_currency'],
            lambda name: CASE WHEN list_contains(header, name)
                THEN nullif(coalesce(cells[list_position(header, name)], ''), 'NA') END
        ) AS texts,
        list_transform(texts, lambda cell: ${number_in_cell}) AS numbers
    FROM records
    WHERE len(cells) <= len(header)
), pairs AS (
    SELECT a.file_id, first(m.file_id ORDER BY m.delivered_at DESC, m.file_id DESC) AS main_file_id
    FROM tender_files AS a
    JOIN tender_files AS m
        ON m.file_name = a.file_name[:-11] || 'main.csv' AND m.delivered_at <= a.delivered_at
    GROUP BY a.file_id
), targets AS (
    SELECT file_id AS target_file_id,
        list_transform([x_link], lambda cell: ${number_in_cell})[1] AS link, count(*) AS n,
        CASE WHEN count(*) = 1 THEN first({
            source: source, ocid: ocid, is_match: is_match, month: month,
            usd: amount / nullif(rate_units_per_usd, 0)
        }) END AS tender
    FROM ${cleaned_records} LEFT JOIN ${stored_rates} USING (currency, month)
    GROUP BY 1, 2
)
SELECT file_id, texts[1] AS award_link, main_file_id, coalesce(n, 0) AS n_matches, tender.source,
    tender.ocid, tender.is_match AS is_furniture, tender.usd AS tender_usd,
    numbers[3] / nullif(rate_units_per_usd, 0) AS award_usd
FROM awards
LEFT JOIN pairs USING (file_id)
LEFT JOIN targets ON target_file_id = main_file_id AND link = numbers[2]
LEFT JOIN ${stored_rates} ON currency = texts[4] AND month = tender.month
