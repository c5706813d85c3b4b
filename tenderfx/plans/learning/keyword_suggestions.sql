WITH texts AS (
    SELECT is_match, lower(concat(tender_title, ' ', tender_description)) AS text
    FROM ${cleaned_tenders}
)
SELECT word, count(*) FILTER (is_match) AS n_matching, count(*) AS n_all,
    n_matching / n_all / (SELECT avg(CAST(is_match AS INTEGER)) FROM texts) AS lift
FROM (SELECT is_match, unnest(list_distinct(regexp_extract_all(text, '\pL+'))) AS word FROM texts)
WHERE NOT contains(word, 'furniture')
GROUP BY word
HAVING n_matching >= 5
