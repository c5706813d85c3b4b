SELECT value_usd, count(*) AS n_tenders FROM ${kept_furniture} GROUP BY value_usd
