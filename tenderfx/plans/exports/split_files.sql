-- Each delivery as a list of records, each a list of cells; the first record is the header.
SELECT file_id, file_name, delivered_at,
    list_transform(
        list_filter(
            regexp_extract_all(regexp_replace(csv_text, '^\x{FEFF}', ''), '(?:"[^"]*"|[^"\n])+'),
            lambda line: line <> chr(13)
        ),
        lambda line: list_transform(
            regexp_extract_all(',' || regexp_replace(line, '\r$', ''), ',((?:"[^"]*"|[^",])*)', 1),
            lambda raw: CASE WHEN raw LIKE '"%' THEN replace(raw[2:-2], '""', '"') ELSE raw END
        )
    ) AS lines
FROM tender_files
