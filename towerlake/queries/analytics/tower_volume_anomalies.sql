WITH $settled,
fences AS (SELECT tower_id, $fence AS upper_fence FROM settled GROUP BY ALL)
SELECT tower_id, timestamp, event_time, data_volume_mb, upper_fence
FROM settled JOIN fences USING (tower_id) WHERE data_volume_mb > upper_fence
