WITH $requests
SELECT processing_date, strftime(processing_date, 'network_metrics_%Y%m%d.csv') AS source_file, count(*) AS requests
FROM requests WHERE processing_date IS NOT NULL GROUP BY ALL
