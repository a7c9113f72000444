WITH $raw,
deliveries AS (
    SELECT tower_id, timestamp, region, signal_strength, data_volume_mb, processing_date, 0 AS arrival
    FROM reading_history
    UNION ALL
    SELECT tower_id, timestamp, region, signal_strength, data_volume_mb, processing_date, 1 FROM silver
)
SELECT * EXCLUDE (arrival), min(processing_date) OVER (PARTITION BY tower_id, timestamp) AS first_processing_date
FROM deliveries
QUALIFY row_number() OVER (PARTITION BY tower_id, timestamp ORDER BY processing_date DESC, arrival DESC) = 1
