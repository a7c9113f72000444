WITH $history
SELECT processing_date, CAST(processing_date - date AS INTEGER) AS delay_days, count(*) AS readings,
    count(DISTINCT tower_id) AS towers, sum(data_volume_mb) AS data_volume_mb,
    count(*) / sum(count(*)) OVER (PARTITION BY processing_date) AS share
FROM silver WHERE event_time IS NOT NULL GROUP BY processing_date, date
