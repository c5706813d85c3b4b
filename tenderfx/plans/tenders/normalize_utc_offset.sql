SELECT row_id,
    CASE WHEN ends_with(release_date, 'Z') THEN left(release_date, -1) || '+0000'
         WHEN regexp_matches(release_date, '[+-]\d\d:\d\d$')
             THEN left(release_date, -3) || right(release_date, 2)
         ELSE release_date END AS release_date
FROM tenders
