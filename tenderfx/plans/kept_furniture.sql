-- The furniture tenders with a plausible dollar value.
SELECT * FROM ${valued_tenders} WHERE is_match AND value_usd > 100 AND value_usd < 10000
