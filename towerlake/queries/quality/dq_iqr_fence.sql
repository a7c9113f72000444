WITH $raw
SELECT processing_date, count(data_volume_mb) AS value_count, quantile_cont(data_volume_mb, 0.25) AS q1,
    quantile_cont(data_volume_mb, 0.75) AS q3, $fence AS upper_fence
FROM typed GROUP BY ALL
