WITH $raw
SELECT source_order, raw_tower_id, tower_id, raw_timestamp, timestamp FROM typed
