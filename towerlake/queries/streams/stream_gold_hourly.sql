WITH $history
SELECT hour_start, region, sum(data_volume_mb) AS total_data_volume_mb, avg(signal_strength) AS avg_signal_strength,
    count(*) AS record_count
FROM silver WHERE event_time IS NOT NULL GROUP BY ALL
