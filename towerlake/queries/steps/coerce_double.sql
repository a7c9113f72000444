WITH $raw
SELECT source_order, raw_signal_strength, signal_strength, raw_data_volume_mb, data_volume_mb FROM typed
