SELECT currency FROM ticker_map WHERE ticker_role IN ('primary', 'fallback')
EXCEPT
SELECT currency FROM ${study_closes} JOIN ticker_map USING (ticker) WHERE ticker_role = 'primary'
