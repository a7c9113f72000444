WITH $usable_files
SELECT processing_date, date, region,
    CASE WHEN coalesce(sent, '') IN $missing_tokens THEN 'NONE' ELSE sent END AS firmware,
    sum(data_volume_mb) AS total_data_volume_mb, avg(signal_strength) AS avg_signal_strength,
    count(*) AS readings, count(DISTINCT tower_id) AS towers
FROM (SELECT *, fields[list_position(header, 'firmware')] AS sent FROM silver)
WHERE event_time IS NOT NULL
GROUP BY ALL
