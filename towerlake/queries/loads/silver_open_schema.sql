WITH $usable_files
SELECT processing_date, tower_id, timestamp, column_name, fields[list_position(header, column_name)] AS value
FROM (SELECT *, unnest(list_distinct(header)) AS column_name FROM silver)
WHERE column_name <> '' AND NOT list_contains($required, column_name) AND value NOT IN $missing_tokens
