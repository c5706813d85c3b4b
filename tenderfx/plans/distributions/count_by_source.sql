SELECT coalesce(country, source_file) AS source, count(*) AS n_tenders
FROM tenders LEFT JOIN source_legend USING (source_file)
GROUP BY ALL
