WITH $requests, $usable_files, $gold,
days AS (
    SELECT DISTINCT processing_date, coalesce(status, 'missing') AS file_status, missing_columns
    FROM requests LEFT JOIN daily_files USING (processing_date) WHERE processing_date IS NOT NULL
),
layers AS (
    SELECT processing_date, 'bronze' AS layer FROM file_rows
    UNION ALL SELECT processing_date, 'silver' FROM silver
    UNION ALL SELECT processing_date, 'hourly' FROM hourly
    UNION ALL SELECT processing_date, 'daily' FROM daily
)
SELECT processing_date,
    CASE file_status WHEN 'usable' THEN 'gold_daily' WHEN 'bad_schema' THEN 'silver' ELSE 'validate' END AS stage,
    CASE file_status WHEN 'usable' THEN 'finished' ELSE 'failed' END AS status,
    nullif(file_status, 'usable') AS cause,
    CASE file_status WHEN 'bad_schema' THEN 'lacks ' || array_to_string(missing_columns, ', ') END AS detail,
    CASE WHEN file_status IN ('usable', 'bad_schema') THEN count(*) FILTER (layer = 'bronze') END AS bronze_rows,
    CASE file_status WHEN 'usable' THEN count(*) FILTER (layer = 'silver') END AS silver_rows,
    CASE file_status WHEN 'usable' THEN count(*) FILTER (layer = 'hourly') END AS gold_hourly_rows,
    CASE file_status WHEN 'usable' THEN count(*) FILTER (layer = 'daily') END AS gold_daily_rows
FROM days LEFT JOIN layers USING (processing_date)
GROUP BY processing_date, file_status, missing_columns
