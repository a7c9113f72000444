requests AS (
    SELECT *, CAST(CASE
        WHEN regexp_full_match(run_date, '\d{4}-\d{1,2}-\d{1,2}') THEN try_strptime(run_date, '%Y-%m-%d')
        WHEN regexp_full_match(run_date, '\d{8}') THEN try_strptime(run_date, '%Y%m%d') END AS DATE) AS processing_date
    FROM run_requests
)
