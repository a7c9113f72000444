WITH loaded AS (WITH $raw SELECT * FROM judged),
retried AS (
    WITH repairs AS (
        SELECT *, regexp_replace(raw_tower_id, '^T', '') AS new_tower_id,
            coalesce(CASE WHEN regexp_full_match(raw_timestamp, '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d')
                THEN CAST(CAST(epoch(TRY_CAST(raw_timestamp AS TIMESTAMP)) AS BIGINT) AS VARCHAR) END, raw_timestamp)
                AS new_timestamp,
            replace(regexp_replace(raw_signal_strength, 'dBm$', ''), chr(8722), '-') AS new_signal,
            regexp_replace(raw_data_volume_mb, 'MB$', '') AS new_volume
        FROM loaded WHERE reason = 'null_value'
    ),
    bronze AS (
        SELECT source_order, processing_date, new_tower_id AS tower_id, raw_region AS region,
            new_timestamp AS timestamp, new_signal AS signal_strength, new_volume AS data_volume_mb,
            list_filter([
                CASE WHEN new_tower_id <> raw_tower_id THEN 'tower_id' END,
                CASE WHEN new_timestamp <> raw_timestamp THEN 'timestamp' END,
                CASE WHEN new_signal <> raw_signal_strength THEN 'signal_strength' END,
                CASE WHEN new_volume <> raw_data_volume_mb THEN 'data_volume_mb' END
            ], lambda name: name IS NOT NULL) AS repaired_columns
        FROM repairs
    ),
    $cleaning
    SELECT * FROM silver
)
SELECT source_order, processing_date, tower_id, timestamp, region, signal_strength, data_volume_mb, repaired_columns
FROM retried ANTI JOIN (SELECT * FROM loaded WHERE reason IS NULL) USING (processing_date, tower_id, timestamp)
