WITH plotted AS (SELECT * FROM ${valued_tenders} WHERE status = 'converted')
SELECT * FROM ${box_plots}
