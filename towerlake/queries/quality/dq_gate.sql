WITH $requests, $usable_files, $cells,
days AS (
    SELECT DISTINCT processing_date, coalesce(status, 'missing') AS status
    FROM requests LEFT JOIN daily_files USING (processing_date) WHERE processing_date IS NOT NULL
),
problems AS (
    SELECT processing_date, status AS problem FROM days WHERE status <> 'usable'
    UNION SELECT processing_date, 'bad_type' FROM cells WHERE is_present AND is_null
    UNION SELECT processing_date, 'null_rate' FROM null_rates WHERE warn
    UNION SELECT processing_date, 'stale' FROM days
    WHERE status = 'usable'
        AND processing_date NOT IN (SELECT processing_date FROM typed WHERE processing_date - date IN (0, 1))
)
SELECT processing_date,
    CASE WHEN status <> 'usable' THEN 'fail' WHEN count(problem) > 0 THEN 'warn' ELSE 'pass' END AS verdict,
    coalesce(list(problem ORDER BY problem) FILTER (problem IS NOT NULL), []) AS reasons
FROM days LEFT JOIN problems USING (processing_date)
GROUP BY processing_date, status
