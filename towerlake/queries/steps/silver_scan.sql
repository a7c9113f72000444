WITH $history
SELECT * EXCLUDE (date, hour, hour_start) REPLACE (make_timestamp(epoch_us(ingestion_timestamp)) AS ingestion_timestamp)
FROM silver
