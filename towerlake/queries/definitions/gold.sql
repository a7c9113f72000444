-- From a table named silver.
hourly AS (
    SELECT processing_date, date, hour, region, sum(data_volume_mb) AS total_data_volume_mb,
        avg(signal_strength) AS avg_signal_strength, count(*) AS record_count
    FROM silver WHERE event_time IS NOT NULL GROUP BY ALL
),
daily AS (
    SELECT processing_date, date, region, sum(data_volume_mb) AS daily_data_volume_mb,
        avg(signal_strength) AS daily_avg_signal_strength, count(*) AS daily_records,
        min(signal_strength) AS min_signal, max(signal_strength) AS max_signal,
        sum(data_volume_mb) / 1024 AS data_volume_gb
    FROM silver WHERE event_time IS NOT NULL GROUP BY ALL
)
