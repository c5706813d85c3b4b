WITH shares AS (
    SELECT source, buyer_id, count(*) AS n_tenders, sum(value_usd) AS total_usd,
        sum(value_usd) / sum(sum(value_usd)) OVER (PARTITION BY source) AS share
    FROM ${valued_tenders}
    WHERE value_usd > 0 AND buyer_id <> ''
    GROUP BY source, buyer_id
)
SELECT *, sum(share * share) OVER (PARTITION BY source) AS source_concentration FROM shares
