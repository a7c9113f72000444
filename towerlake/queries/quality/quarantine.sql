WITH $raw
SELECT source_order, processing_date, reason, CASE WHEN reason = 'duplicate' THEN first_order END AS kept_source_order,
    raw_tower_id AS tower_id, raw_region AS region, raw_timestamp AS timestamp,
    raw_signal_strength AS signal_strength, raw_data_volume_mb AS data_volume_mb
FROM judged WHERE reason IS NOT NULL
