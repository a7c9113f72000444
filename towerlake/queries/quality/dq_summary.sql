WITH $raw, $counts, $anomalies,
nulls AS (
    SELECT processing_date, count(*) - count(tower_id) AS tower_id_nulls, count(*) - count(region) AS region_nulls,
        count(*) - count(timestamp) AS timestamp_nulls, count(*) - count(signal_strength) AS signal_nulls,
        count(*) - count(data_volume_mb) AS volume_nulls
    FROM typed GROUP BY ALL
),
samples AS (
    SELECT processing_date, list(source_order ORDER BY position) AS orders FROM anomalies
    WHERE position <= 5 GROUP BY ALL
)
SELECT processing_date, initial_count, final_count, removed_count, tower_id_nulls, region_nulls, timestamp_nulls,
    signal_nulls, volume_nulls, signal_out_of_range_count, coalesce(orders, []) AS anomalies_sample
FROM counts JOIN nulls USING (processing_date) LEFT JOIN samples USING (processing_date)
