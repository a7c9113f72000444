WITH $history,
readings AS (
    SELECT *, CASE WHEN date IS NULL THEN 'undated' WHEN date > processing_date THEN 'ahead'
                   WHEN date < processing_date - 7 THEN 'reset' END AS fault
    FROM silver
),
bad AS (
    SELECT tower_id FROM readings GROUP BY tower_id, processing_date
    HAVING count(fault) >= 6 AND 2 * count(fault) >= count(*)
)
SELECT tower_id, count(*) AS readings, count(*) FILTER (fault = 'undated') AS undated,
    count(*) FILTER (fault = 'ahead') AS ahead, count(*) FILTER (fault = 'reset') AS reset,
    sum(data_volume_mb) FILTER (fault IS NOT NULL) AS misplaced_mb,
    max(processing_date) FILTER (fault IS NOT NULL) AS last_faulty_batch, count(fault) / count(*) AS faulty_share,
    (SELECT count(*) FROM bad WHERE bad.tower_id = readings.tower_id) AS bad_batches,
    CASE WHEN tower_id IN (SELECT tower_id FROM bad) THEN 'lasting' ELSE 'stray' END AS fault
FROM readings GROUP BY tower_id HAVING count(fault) > 0
