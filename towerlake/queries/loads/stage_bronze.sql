WITH $files
SELECT source_file, processing_date, tower_id, region, timestamp, signal_strength, data_volume_mb, malformed
FROM file_rows
