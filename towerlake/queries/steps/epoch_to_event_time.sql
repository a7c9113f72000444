WITH $raw
SELECT source_order, timestamp, event_time FROM typed
