WITH $raw, $cells
SELECT processing_date, column_name, count(*) FILTER (is_present) AS present_count,
    count(*) FILTER (is_present AND is_null) AS bad_count,
    arg_min(text, source_order) FILTER (is_present AND is_null) AS first_bad_value
FROM cells WHERE column_name <> 'region' GROUP BY ALL
