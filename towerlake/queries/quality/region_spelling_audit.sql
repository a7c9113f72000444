WITH $raw
SELECT coalesce(raw_region, '') AS raw_region, region, region IN $known_regions AS is_known, count(*) AS readings,
    count(DISTINCT tower_id) AS towers, min(processing_date) AS first_seen, max(processing_date) AS last_seen
FROM typed GROUP BY 1, 2
