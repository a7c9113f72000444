SELECT tower_id, timestamp, count(*) AS batches, min(processing_date) AS first_processing_date,
    max(processing_date) AS last_processing_date,
    count(DISTINCT (region, signal_strength, data_volume_mb)) > 1 AS conflicting,
    list_sum(list(data_volume_mb ORDER BY processing_date DESC)[2:]) AS surplus_mb
FROM reading_history GROUP BY ALL HAVING count(*) > 1
