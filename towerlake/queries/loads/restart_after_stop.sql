WITH $raw
SELECT processing_date, count(*) AS bronze_rows, count(*) FILTER (reason IS NULL) AS silver_rows,
    count(DISTINCT (date, hour, region)) FILTER (in_gold) AS hourly_rows,
    count(DISTINCT (date, region)) FILTER (in_gold) AS daily_rows,
    count(*) FILTER (in_gold) AS hourly_records, count(*) FILTER (in_gold) AS daily_records
FROM (SELECT *, reason IS NULL AND event_time IS NOT NULL AS in_gold FROM judged)
GROUP BY processing_date
