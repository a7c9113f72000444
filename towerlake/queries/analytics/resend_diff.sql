WITH earlier AS (
    WITH bronze AS (SELECT * FROM raw_readings WHERE processing_date IN (SELECT processing_date FROM resent_readings)),
        $cleaning
    SELECT * FROM silver
),
later AS (WITH bronze AS (SELECT * FROM resent_readings), $cleaning SELECT * FROM silver)
SELECT processing_date, tower_id, timestamp,
    CASE WHEN earlier.region IS NULL THEN 'added' WHEN later.region IS NULL THEN 'removed' ELSE 'changed' END AS change,
    earlier.region AS old_region, later.region AS new_region,
    earlier.signal_strength AS old_signal, later.signal_strength AS new_signal,
    earlier.data_volume_mb AS old_volume_mb, later.data_volume_mb AS new_volume_mb
FROM earlier FULL JOIN later USING (processing_date, tower_id, timestamp)
WHERE old_region IS DISTINCT FROM new_region OR old_signal <> new_signal OR old_volume_mb <> new_volume_mb
