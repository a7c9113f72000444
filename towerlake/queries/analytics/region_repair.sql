WITH $settled,
neighbours AS (
    SELECT tower_id, timestamp, region, known,
        lag(known IGNORE NULLS) OVER by_time AS earlier, lead(known IGNORE NULLS) OVER by_time AS later
    FROM (SELECT *, CASE WHEN region IN $known_regions THEN region END AS known FROM settled)
    WINDOW by_time AS (PARTITION BY tower_id ORDER BY timestamp)
)
SELECT tower_id, timestamp, region, coalesce(earlier, later) AS repaired_region,
    CASE WHEN earlier IS NOT NULL THEN 'earlier' WHEN later IS NOT NULL THEN 'later' ELSE 'none' END AS basis
FROM neighbours WHERE known IS NULL
