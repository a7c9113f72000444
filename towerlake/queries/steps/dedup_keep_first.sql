WITH $raw
SELECT processing_date, tower_id, timestamp, region, signal_strength, data_volume_mb, source_order FROM silver
