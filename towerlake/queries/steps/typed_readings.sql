WITH $raw
SELECT source_order, tower_id, region, timestamp, signal_strength, data_volume_mb, event_time, date, hour FROM typed
