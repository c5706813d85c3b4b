WITH plotted AS (SELECT * FROM ${valued_tenders} WHERE status = 'converted' AND is_match)
SELECT row_id, source, value_usd, side, lower_hinge, upper_hinge
FROM ${boxed_values}
WHERE side IS NOT NULL
