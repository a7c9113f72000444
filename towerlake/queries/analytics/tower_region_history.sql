WITH $settled,
marked AS (
    SELECT *, region IS DISTINCT FROM lag(region) OVER (PARTITION BY tower_id ORDER BY timestamp) AS moved
    FROM settled WHERE region IN $known_regions
),
numbered AS (
    SELECT *, CAST(count(*) FILTER (moved) OVER (PARTITION BY tower_id ORDER BY timestamp) AS INTEGER) AS version
    FROM marked
)
SELECT tower_id, version, region, min(event_time) AS valid_from,
    lead(min(event_time)) OVER (PARTITION BY tower_id ORDER BY version) AS valid_to, count(*) AS readings
FROM numbered GROUP BY tower_id, version, region
