-- The UTC time in the text named release_date.
CASE WHEN release_date >= '0001' AND regexp_full_match(
    release_date,
    '\d{4}-\d\d-\d\d[T ]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d+)?(Z|[+-]((0\d|1[0-7]):?[0-5]\d|18:?00))?'
) THEN
    TRY_CAST(regexp_extract(release_date, '^.{19}(\.\d{1,6})?') AS TIMESTAMP)
    - to_minutes(coalesce(
        TRY_CAST(regexp_extract(release_date[20:], '[+-]\d\d') AS BIGINT) * 60
        + TRY_CAST(regexp_extract(release_date[20:], '[+-]') || right(release_date, 2) AS BIGINT),
        0
    ))
END
