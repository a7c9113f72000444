WITH $settled,
hours AS (
    SELECT tower_id, hour_start, sum(data_volume_mb) AS volume, avg(signal_strength) AS signal FROM settled GROUP BY ALL
),
pairs AS (
    SELECT *, date_diff('hour', hour_start, lead(hour_start) OVER by_hour) AS distance,
        lead(volume) OVER by_hour AS next_volume, lead(signal) OVER by_hour AS next_signal
    FROM hours WINDOW by_hour AS (PARTITION BY tower_id ORDER BY hour_start)
)
SELECT tower_id, hour_start, volume AS data_volume_mb, signal AS signal_strength, false AS filled FROM hours
UNION ALL
SELECT tower_id, hour_start + to_hours(step), volume + (next_volume - volume) * step / distance,
    signal + (next_signal - signal) * step / distance, true
FROM (SELECT *, unnest(range(1, distance)) AS step FROM pairs WHERE distance <= 4)
