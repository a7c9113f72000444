WITH $raw
SELECT processing_date, count(*) AS bronze_rows, count(broken_rule) AS invalid_rows,
    count(*) FILTER (reason = 'duplicate') AS duplicate_rows, count(*) FILTER (reason IS NULL) AS silver_rows,
    count(*) FILTER (reason IS NULL AND event_time IS NULL) AS undated_rows,
    count(event_time) FILTER (reason IS NULL) AS gold_records,
    coalesce(sum(data_volume_mb) FILTER (reason = 'duplicate'), 0) AS duplicate_mb,
    coalesce(sum(data_volume_mb) FILTER (reason IS NULL AND event_time IS NULL), 0) AS undated_mb,
    coalesce(sum(data_volume_mb) FILTER (reason IS NULL AND event_time IS NOT NULL), 0) AS gold_mb
FROM judged GROUP BY processing_date
