-- The histogram of the relation named kept.
WITH extent AS (
    SELECT min(value_usd) AS low, max(value_usd) AS high, count(*) AS n FROM kept HAVING n > 0
), sized AS (
    SELECT *, nullif(high - low, 0) / ceil(log2(n) + 1) AS raw, pow(10, floor(log10(raw))) AS unit,
        unit * CASE WHEN raw / unit <= 1.4 THEN 1 WHEN raw / unit <= 2.8 THEN 2
                    WHEN raw / unit <= 7 THEN 5 ELSE 10 END AS width
    FROM extent
), bins AS (
    SELECT CAST(bin AS INTEGER) AS bin, coalesce(1e-7 * width, 0) AS slack,
        coalesce((floor(low / width) + bin - 1) * width, low) AS lower_edge,
        coalesce((floor(low / width) + bin) * width, high) AS upper_edge
    FROM (
        SELECT *, unnest(generate_series(
            1, CAST(coalesce(ceil(high / width) - floor(low / width), 1) AS BIGINT)
        )) AS bin
        FROM sized
    )
)
SELECT bin, lower_edge, upper_edge, count(value_usd) AS n_values
FROM bins
LEFT JOIN kept ON (bin = 1 OR value_usd > lower_edge + slack) AND value_usd <= upper_edge + slack
GROUP BY ALL
