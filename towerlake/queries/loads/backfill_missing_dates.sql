WITH $requests, $usable_files,
days AS (
    SELECT CAST(unnest(generate_series(min(processing_date), max(processing_date), INTERVAL 1 DAY)) AS DATE)
        AS processing_date
    FROM daily_files
),
stored AS (
    SELECT processing_date, count(*) AS readings, sum(data_volume_mb) FILTER (event_time IS NOT NULL) AS volume
    FROM silver GROUP BY ALL
)
SELECT processing_date,
    CASE WHEN status IS DISTINCT FROM 'usable' THEN coalesce(status, 'missing')
         WHEN processing_date IN (SELECT processing_date FROM requests WHERE run_type = 'scheduled') THEN 'kept'
         ELSE 'loaded' END AS outcome,
    CASE WHEN status = 'usable' THEN coalesce(readings, 0) END AS silver_rows,
    CASE WHEN status = 'usable' THEN coalesce(volume, 0) END AS total_data_volume_mb
FROM days LEFT JOIN daily_files USING (processing_date) LEFT JOIN stored USING (processing_date)
