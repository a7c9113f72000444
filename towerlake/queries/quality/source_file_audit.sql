WITH $requests,
expected AS (SELECT *, strftime(processing_date, 'network_metrics_%Y%m%d.csv') AS source_file FROM requests)
SELECT request_id, processing_date, source_file,
    CASE WHEN processing_date IS NULL THEN 'bad_date' WHEN file_name IS NULL THEN 'missing'
         WHEN size_bytes = 0 THEN 'empty' ELSE 'ok' END AS status
FROM expected LEFT JOIN landing_files ON file_name = source_file
