WITH $raw
SELECT source_order, tower_id, timestamp, signal_strength, data_volume_mb
FROM typed WHERE broken_rule IS DISTINCT FROM 'null_value'
