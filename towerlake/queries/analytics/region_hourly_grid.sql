WITH $settled
SELECT hour_start,
    coalesce(sum(data_volume_mb) FILTER (region = 'NORTH'), 0) AS north_mb,
    coalesce(sum(data_volume_mb) FILTER (region = 'SOUTH'), 0) AS south_mb,
    coalesce(sum(data_volume_mb) FILTER (region = 'EAST'), 0) AS east_mb,
    coalesce(sum(data_volume_mb) FILTER (region = 'WEST'), 0) AS west_mb,
    coalesce(sum(data_volume_mb) FILTER (region NOT IN $known_regions), 0) AS other_mb,
    count(DISTINCT tower_id) AS towers
FROM period_hours LEFT JOIN settled USING (hour_start) GROUP BY hour_start
