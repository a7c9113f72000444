WITH $settled,
hours AS (
    SELECT date, region, hour, sum(data_volume_mb) AS volume, avg(signal_strength) AS signal FROM settled GROUP BY ALL
)
SELECT date, region, hour AS busy_hour, volume AS busy_volume_mb, signal AS busy_avg_signal,
    sum(volume) OVER (PARTITION BY date, region) AS daily_data_volume_mb,
    volume / nullif(daily_data_volume_mb, 0) AS busy_share
FROM hours
QUALIFY row_number() OVER (PARTITION BY date, region ORDER BY round(volume, 4) DESC, hour) = 1
