WITH matched AS (
    SELECT DISTINCT topic, row_id, source,
        CASE WHEN value_usd > 100 AND value_usd < 10000 THEN value_usd END AS kept
    FROM ${valued_tenders}
    JOIN search_keywords ON TRY(regexp_matches(
        concat(tender_title, ' ', tender_description, ' ', tender_additionalprocurementcategory),
        keyword, 'i'
    ))
)
SELECT topic, source, count(*) AS n_matching, count(kept) AS n_tenders, avg(kept) AS mean_value_usd
FROM matched
GROUP BY topic, source
