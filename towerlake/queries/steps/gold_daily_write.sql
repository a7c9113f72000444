WITH $history
SELECT processing_date, count(DISTINCT (date, region)) FILTER (event_time IS NOT NULL) AS row_count
FROM silver GROUP BY ALL
