WITH $files
SELECT processing_date, count(source_order) AS line_count,
    count(source_order) FILTER (fields IS NULL) AS blank_lines,
    count(*) FILTER (len(fields) < len(file.header)) AS short_lines,
    count(*) FILTER (len(fields) > len(file.header)) AS long_lines,
    count(*) FILTER (list_prepend(regexp_replace(fields[1], '^\x{FEFF}', ''), fields[2:]) = file.header)
        AS header_lines,
    min(source_order) FILTER (len(fields) <> len(file.header)) AS first_malformed
FROM daily_files AS file LEFT JOIN file_lines USING (processing_date)
WHERE file.status <> 'empty'
GROUP BY processing_date
