WITH $raw, $anomalies
SELECT source_order, processing_date, tower_id, data_volume_mb, kind, upper_fence FROM anomalies
