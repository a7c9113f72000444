WITH $raw
SELECT tower_id, min(event_time) OVER (PARTITION BY tower_id) AS first_seen, event_time AS last_seen, region,
    signal_strength, data_volume_mb, processing_date
FROM typed WHERE broken_rule IS NULL AND date <= processing_date
QUALIFY row_number() OVER (PARTITION BY tower_id ORDER BY timestamp DESC, processing_date DESC, source_order) = 1
