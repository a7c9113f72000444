WITH $raw
SELECT processing_date, max(event_time) FILTER (date <= processing_date) AS latest_event_time,
    CAST(processing_date - CAST(latest_event_time AS DATE) AS INTEGER) AS lag_days,
    count(*) FILTER (date > processing_date) AS future_rows, coalesce(lag_days > 1, true) AS is_stale
FROM typed GROUP BY processing_date
