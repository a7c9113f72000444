WITH $raw
SELECT source_order, event_time, date, hour FROM typed
