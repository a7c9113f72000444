['tower_id', 'region', 'timestamp', 'signal_strength', 'data_volume_mb']
