WITH closes AS ${study_closes}
SELECT * FROM ${aligned_series} WHERE currency <> 'USD'
