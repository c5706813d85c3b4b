WITH RECURSIVE named AS (
    SELECT source, buyer_id,
        nullif(trim(regexp_replace(lower(buyer_name), '[[:space:]]+', ' ', 'g'), ' '), '') AS name,
        count(*) AS n
    FROM ${cleaned_tenders}
    WHERE buyer_id <> ''
    GROUP BY ALL
), links AS (
    SELECT DISTINCT source, a.buyer_id AS reached, b.buyer_id AS next_id
    FROM named AS a JOIN named AS b USING (source, name)
), reachable AS (
    SELECT DISTINCT source, buyer_id, buyer_id AS reached FROM named
    UNION
    SELECT source, buyer_id, next_id FROM reachable JOIN links USING (source, reached)
)
SELECT source, buyer_id, group_buyer_id, count(*) OVER same_group AS n_ids,
    CAST(sum(n) OVER same_group AS BIGINT) AS n_group_tenders
FROM (SELECT source, buyer_id, min(reached) AS group_buyer_id FROM reachable GROUP BY ALL)
JOIN (SELECT source, buyer_id, sum(n) AS n FROM named GROUP BY ALL) USING (source, buyer_id)
WINDOW same_group AS (PARTITION BY source, group_buyer_id)
