SELECT source, CAST(year(month) AS INTEGER) AS year,
    CAST(row_number() OVER (
        PARTITION BY source, year(month) ORDER BY value_usd DESC, row_id
    ) AS INTEGER) AS position,
    row_id, value_usd, tender_title
FROM ${valued_tenders}
WHERE is_match AND status = 'converted'
QUALIFY position <= 10
