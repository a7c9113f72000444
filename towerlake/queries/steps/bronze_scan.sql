SELECT * REPLACE (make_timestamp(epoch_us(ingestion_timestamp)) AS ingestion_timestamp) FROM raw_readings
