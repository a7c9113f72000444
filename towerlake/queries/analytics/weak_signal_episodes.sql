WITH $settled,
weak AS (
    SELECT tower_id, hour_start, min(signal_strength) AS signal, sum(data_volume_mb) AS volume
    FROM settled GROUP BY ALL HAVING bool_and(signal_strength < -110)
),
marked AS (
    SELECT *, hour_start - INTERVAL 1 HOUR IS DISTINCT FROM lag(hour_start)
        OVER (PARTITION BY tower_id ORDER BY hour_start) AS starts FROM weak
),
numbered AS (SELECT *, count(*) FILTER (starts) OVER (PARTITION BY tower_id ORDER BY hour_start) AS episode FROM marked)
SELECT tower_id, min(hour_start) AS episode_start, max(hour_start) + INTERVAL 1 HOUR AS episode_end,
    CAST(count(*) AS INTEGER) AS hours, min(signal) AS min_signal, sum(volume) AS data_volume_mb
FROM numbered GROUP BY tower_id, episode HAVING count(*) >= 2
