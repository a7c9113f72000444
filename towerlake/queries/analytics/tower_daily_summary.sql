WITH $settled,
readings AS (SELECT *, sum(data_volume_mb) OVER (PARTITION BY tower_id, hour_start) AS hour_volume FROM settled)
SELECT tower_id, date, sum(data_volume_mb) AS daily_data_volume_mb, avg(signal_strength) AS daily_avg_signal_strength,
    count(*) AS daily_records, min(signal_strength) AS min_signal, max(signal_strength) AS max_signal,
    first(hour ORDER BY round(hour_volume, 4) DESC, hour) AS peak_hour,
    first(hour_volume ORDER BY round(hour_volume, 4) DESC, hour) AS peak_volume_mb
FROM readings GROUP BY ALL
