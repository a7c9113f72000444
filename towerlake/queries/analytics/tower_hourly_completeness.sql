WITH $settled,
grid AS (
    SELECT tower_id, CAST(unnest(generate_series(min(date), max(date), INTERVAL 1 DAY)) AS DATE) AS date
    FROM settled GROUP BY tower_id
),
days AS (
    SELECT tower_id, date, count(hour) AS readings, count(DISTINCT hour) AS reported, list(hour) AS hours
    FROM grid LEFT JOIN settled USING (tower_id, date) GROUP BY ALL
)
SELECT tower_id, date, readings, CAST(reported AS INTEGER) AS hours_reported,
    list_filter(CAST(range(24) AS INTEGER[]), lambda hour: NOT list_contains(hours, hour)) AS missing_hours
FROM days
