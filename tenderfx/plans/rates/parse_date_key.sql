SELECT request_id, request_date,
    CASE WHEN request_date >= '0001' AND regexp_matches(request_date, '^\d{4}-\d\d-\d\d($|[T ])')
         THEN TRY_CAST(left(request_date, 10) AS DATE) END AS request_day
FROM rate_requests
