WITH $raw
SELECT source_order, data_volume_mb FROM typed WHERE data_volume_mb >= 0
