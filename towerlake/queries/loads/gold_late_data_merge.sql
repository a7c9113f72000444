WITH $history
SELECT date, region, sum(data_volume_mb) AS daily_data_volume_mb, avg(signal_strength) AS daily_avg_signal_strength,
    count(*) AS daily_records, min(signal_strength) AS min_signal, max(signal_strength) AS max_signal,
    count(DISTINCT processing_date) AS batches, count(*) FILTER (processing_date > date) AS late_records
FROM silver WHERE event_time IS NOT NULL GROUP BY ALL
