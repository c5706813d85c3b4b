SELECT count(*) AS n_requests, count(DISTINCT (currency, month)) AS n_distinct_requests
FROM ${complete_keys}
