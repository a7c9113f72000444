WITH $history, $gold
SELECT processing_date, date, region, daily_data_volume_mb, data_volume_gb FROM daily
