WITH $settled,
heard AS (SELECT DISTINCT tower_id, hour_start, last_day FROM settled),
placed AS (
    SELECT tower_id, hour_start, arg_max(region, timestamp) AS region
    FROM settled WHERE region IN $known_regions GROUP BY ALL
),
expected AS (
    SELECT tower_id, CAST(last_day + 1 AS TIMESTAMP) AS period_end,
        unnest(generate_series(min(hour_start), last_day + INTERVAL 23 HOUR, INTERVAL 1 HOUR)) AS hour_start
    FROM heard GROUP BY tower_id, last_day
),
hours AS (
    SELECT placed.region, expected.hour_start, period_end, count(*) FILTER (heard.tower_id IS NULL) AS silent,
        silent / count(*) AS share
    FROM expected
    ASOF JOIN placed ON expected.tower_id = placed.tower_id AND expected.hour_start >= placed.hour_start
    LEFT JOIN heard ON expected.tower_id = heard.tower_id AND expected.hour_start = heard.hour_start
    GROUP BY placed.region, expected.hour_start, period_end
),
bad_hours AS (
    SELECT *, hour_start - to_hours(row_number() OVER (PARTITION BY region ORDER BY hour_start)) AS incident
    FROM hours WHERE silent >= 2 AND share >= 0.5
)
SELECT region, min(hour_start) AS incident_start, max(hour_start) + INTERVAL 1 HOUR AS incident_end,
    max(silent) AS peak_silent_towers, max(share) AS peak_silent_share, CAST(sum(silent) AS BIGINT) AS lost_tower_hours,
    incident_end = max(period_end) AS ongoing
FROM bad_hours GROUP BY region, incident
