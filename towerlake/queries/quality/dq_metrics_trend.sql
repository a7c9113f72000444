WITH $raw, $counts
SELECT processing_date, metric, value, lag(processing_date) OVER by_day AS previous_date,
    value - lag(value) OVER by_day AS delta
FROM counts UNPIVOT (value FOR metric IN (initial_count, final_count, removed_count, signal_out_of_range_count))
WINDOW by_day AS (PARTITION BY metric ORDER BY processing_date)
