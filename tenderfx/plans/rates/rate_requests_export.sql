SELECT currency AS tender_value_currency, month, count(*) AS n_tenders
FROM ${complete_keys}
GROUP BY ALL
