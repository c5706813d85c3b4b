-- The relation named plotted, with each source's box and the side on which a row is an outlier.
WITH sorted AS (
    SELECT source, list(value_usd ORDER BY value_usd) AS v, (count(*) + 3) // 2 AS twice_rank
    FROM plotted
    GROUP BY source
), boxes AS (
    SELECT source, list_median(v) AS median,
        (v[twice_rank // 2] + v[(twice_rank + 1) // 2]) / 2 AS lower_hinge,
        (v[-(twice_rank // 2)] + v[-((twice_rank + 1) // 2)]) / 2 AS upper_hinge
    FROM sorted
)
SELECT row_id, source, value_usd, median, lower_hinge, upper_hinge,
    CASE WHEN value_usd < lower_hinge - 1.5 * (upper_hinge - lower_hinge) THEN 'low'
         WHEN value_usd > upper_hinge + 1.5 * (upper_hinge - lower_hinge) THEN 'high' END AS side
FROM plotted JOIN boxes USING (source)
