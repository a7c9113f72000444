WITH undated AS (
    SELECT *, CASE WHEN timestamp / 1000 - epoch(processing_date) BETWEEN -7 * 86400 AND 86399.9995 THEN 'ms'
                   WHEN timestamp / 1000000 - epoch(processing_date) BETWEEN -7 * 86400 AND 86399.9999995 THEN 'us'
                   ELSE 'unknown' END AS unit,
        timestamp // CASE unit WHEN 'ms' THEN 1000 WHEN 'us' THEN 1000000 END AS seconds
    FROM reading_history WHERE event_time IS NULL
)
SELECT processing_date, tower_id, timestamp, unit, make_timestamp(seconds * 1000000) AS repaired_time,
    EXISTS (SELECT 1 FROM reading_history AS stored
        WHERE stored.tower_id = undated.tower_id AND stored.timestamp = undated.seconds)
        AS already_present,
    data_volume_mb
FROM undated
