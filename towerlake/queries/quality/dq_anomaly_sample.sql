WITH $raw, $anomalies
SELECT processing_date, position, source_order, tower_id, region, timestamp, signal_strength, data_volume_mb, kind
FROM anomalies WHERE position <= 5
