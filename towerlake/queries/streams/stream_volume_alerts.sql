WITH $raw,
fences AS (SELECT tower_id, $fence AS tower_fence FROM reading_history GROUP BY ALL)
SELECT source_order, tower_id, timestamp, data_volume_mb,
    coalesce(tower_fence, (SELECT $fence FROM reading_history)) AS upper_fence,
    CASE WHEN tower_fence IS NULL THEN 'network' ELSE 'tower' END AS basis
FROM typed LEFT JOIN fences USING (tower_id)
WHERE broken_rule IS NULL AND data_volume_mb > upper_fence
