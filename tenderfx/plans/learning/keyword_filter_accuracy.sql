WITH majority AS (
    SELECT row_id, avg(CAST(is_furniture AS INTEGER)) > 0.5 AS label
    FROM tender_labels
    GROUP BY row_id
    HAVING avg(CAST(is_furniture AS INTEGER)) <> 0.5
)
SELECT source, count(*) AS n_labelled, count(*) FILTER (is_match AND label) AS n_true_hits,
    count(*) FILTER (is_match AND NOT label) AS n_false_hits,
    count(*) FILTER (NOT is_match AND label) AS n_missed,
    n_true_hits / nullif(n_true_hits + n_false_hits, 0) AS hit_precision,
    n_true_hits / nullif(n_true_hits + n_missed, 0) AS hit_recall
FROM ${cleaned_tenders} JOIN majority USING (row_id)
GROUP BY source
