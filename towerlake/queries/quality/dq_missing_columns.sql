WITH $files
SELECT processing_date, file_name AS source_file, missing_columns, status = 'usable' AS is_complete
FROM daily_files WHERE status <> 'empty'
