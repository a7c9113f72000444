WITH $raw, $cells,
frequencies AS (SELECT processing_date, column_name, text, count(*) AS copies FROM cells GROUP BY ALL)
SELECT processing_date, column_name, coalesce(max(copies) FILTER (text IS NULL), 0) AS null_count,
    count(text) AS distinct_count, CAST(max(length(text)) AS INTEGER) AS max_length,
    first(text ORDER BY copies DESC, text) FILTER (text IS NOT NULL) AS top_value,
    coalesce(max(copies) FILTER (text IS NOT NULL), 0) AS top_count
FROM frequencies GROUP BY ALL
