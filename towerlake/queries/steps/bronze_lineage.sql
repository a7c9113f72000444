WITH $files
SELECT processing_date, source_file, count(*) AS row_count, CAST(1 AS BIGINT) AS ingestion_times
FROM file_rows GROUP BY ALL
