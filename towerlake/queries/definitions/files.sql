-- The daily files with their headers, and their lines as rows.
records AS (
    SELECT file_name, NULL AS source_order, regexp_replace(header_line, '^\x{FEFF}|\r$', '', 'g') AS record
    FROM landing_files
    UNION ALL
    SELECT file_name, source_order, regexp_replace(line, '\r$', '') FROM landing_lines
),
split_records AS (
    SELECT file_name, source_order, CASE WHEN NOT regexp_full_match(record, '[ \t]*') THEN list_transform(
        regexp_extract_all(record || ',', '("(?:[^"]|"")*"|[^,]*),', 1),
        lambda field: CASE WHEN field LIKE '"%"' THEN replace(field[2:-2], '""', '"') ELSE field END) END AS fields
    FROM records
),
daily_files AS (
    SELECT file_name, size_bytes,
        CAST(try_strptime(file_name[17:24], '%Y%m%d') AS DATE) AS processing_date,
        coalesce(fields, []) AS header,
        list_filter($required, lambda name: NOT list_contains(coalesce(fields, []), name)) AS missing_columns,
        CASE WHEN size_bytes = 0 THEN 'empty' WHEN len(missing_columns) > 0 THEN 'bad_schema' ELSE 'usable' END
            AS status
    FROM landing_files JOIN split_records USING (file_name)
    WHERE source_order IS NULL AND regexp_full_match(file_name, 'network_metrics_\d{8}\.csv')
        AND processing_date IS NOT NULL
),
file_lines AS (
    SELECT * FROM daily_files JOIN split_records USING (file_name) WHERE source_order IS NOT NULL AND status <> 'empty'
),
file_rows AS (
    SELECT file_name AS source_file, processing_date, source_order, status, header, fields,
        nullif(fields[list_position(header, 'tower_id')], '') AS tower_id,
        nullif(fields[list_position(header, 'region')], '') AS region,
        nullif(fields[list_position(header, 'timestamp')], '') AS timestamp,
        nullif(fields[list_position(header, 'signal_strength')], '') AS signal_strength,
        nullif(fields[list_position(header, 'data_volume_mb')], '') AS data_volume_mb,
        len(fields) <> len(header) AS malformed
    FROM file_lines
    WHERE fields IS NOT NULL
)
