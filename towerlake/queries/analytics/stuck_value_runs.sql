WITH $settled,
numbered AS (
    SELECT *, row_number() OVER (PARTITION BY tower_id ORDER BY timestamp)
        - row_number() OVER (PARTITION BY tower_id, signal_strength, data_volume_mb ORDER BY timestamp) AS run
    FROM settled
)
SELECT tower_id, min(event_time) AS run_start, max(event_time) AS run_end, count(*) AS readings, signal_strength,
    data_volume_mb
FROM numbered GROUP BY tower_id, run, signal_strength, data_volume_mb HAVING count(*) >= 4
