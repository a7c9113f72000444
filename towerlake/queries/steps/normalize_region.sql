WITH $raw
SELECT source_order, raw_region, region FROM typed
