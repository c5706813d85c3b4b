WITH kept AS ${kept_furniture}
SELECT * FROM ${tidy_bins}
