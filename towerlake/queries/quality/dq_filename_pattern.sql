SELECT file_name, regexp_full_match(file_name, 'network_metrics_\d{8}\.csv') AS is_valid,
    CASE WHEN is_valid THEN CAST(try_strptime(file_name[17:24], '%Y%m%d') AS DATE) END AS file_date
FROM landing_files
