WITH $history,
seen AS (
    SELECT processing_date, count(DISTINCT (date, hour, region)) FILTER (event_time IS NOT NULL) AS hourly_rows,
        coalesce(list(DISTINCT region) FILTER (event_time IS NOT NULL), []) AS names
    FROM silver GROUP BY ALL
)
SELECT processing_date, hourly_rows, len(names) AS regions,
    list_filter(['EAST', 'NORTH', 'SOUTH', 'WEST'], lambda name: NOT list_contains(names, name)) AS absent_regions
FROM seen
