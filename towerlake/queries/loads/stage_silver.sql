WITH $raw
SELECT processing_date, tower_id, timestamp, region, signal_strength, data_volume_mb, event_time, date, hour,
    source_order, source_file
FROM silver
