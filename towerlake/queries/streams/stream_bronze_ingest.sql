WITH $files
SELECT processing_date, source_file, count(*) AS bronze_rows, count(*) FILTER (malformed) AS malformed_rows,
    count(DISTINCT tower_id) AS tower_texts
FROM file_rows GROUP BY ALL
