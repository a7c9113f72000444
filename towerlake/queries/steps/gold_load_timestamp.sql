WITH $history, $gold
SELECT processing_date, count(*) AS row_count, CAST(1 AS BIGINT) AS load_times FROM hourly GROUP BY ALL
