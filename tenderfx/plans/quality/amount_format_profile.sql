SELECT source_file,
    regexp_replace(regexp_replace(tender_value_amount, '[A-Za-z]+', 'A', 'g'), '\d+', '9', 'g') AS shape,
    count(*) AS n_rows, count(*) - count(amount) AS n_unreadable,
    min(amount) AS min_amount, max(amount) AS max_amount
FROM ${cleaned_tenders}
WHERE tender_value_amount IS NOT NULL
GROUP BY ALL
