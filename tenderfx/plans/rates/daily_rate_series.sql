WITH closes AS ${study_closes}, merged AS ${aligned_series}
SELECT * FROM merged WHERE currency <> 'USD'
UNION ALL
SELECT DISTINCT quote_date, 'USD', 1, 'base' FROM merged
