SELECT processing_date, count(*) AS row_count FROM raw_readings GROUP BY ALL
