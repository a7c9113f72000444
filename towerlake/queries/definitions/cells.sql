-- One row per typed row and required column.
cells AS (
    SELECT processing_date, source_order, unnest($required) AS column_name,
        unnest([raw_tower_id, raw_region, raw_timestamp, raw_signal_strength, raw_data_volume_mb]) AS text,
        unnest([tower_id IS NULL, region IS NULL, timestamp IS NULL, signal_strength IS NULL, data_volume_mb IS NULL])
            AS is_null,
        coalesce(text, '') NOT IN $missing_tokens AS is_present
    FROM typed
),
null_rates AS (
    SELECT processing_date, column_name, count(*) FILTER (is_null) AS nulls, 100 * nulls / count(*) AS pct,
        nulls * 100 > 5 * count(*) AS warn
    FROM cells GROUP BY processing_date, column_name
)
