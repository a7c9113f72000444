WITH $settled,
attempts AS (
    SELECT *, CASE WHEN event_time IS NOT NULL THEN timestamp
            WHEN timestamp / 1000 - epoch(processing_date) BETWEEN -7 * 86400 AND 86399.9995 THEN timestamp // 1000
            WHEN timestamp / 1000000 - epoch(processing_date) BETWEEN -7 * 86400 AND 86399.9999995
                THEN timestamp // 1000000 END AS seconds
    FROM silver
),
kept AS (
    SELECT tower_id, seconds, CAST(make_timestamp(seconds * 1000000) AS DATE) AS day, data_volume_mb,
        CASE WHEN region IN $known_regions THEN region END AS known
    FROM attempts, period WHERE day BETWEEN first_day AND last_day
    QUALIFY row_number() OVER (PARTITION BY tower_id, seconds ORDER BY processing_date DESC, timestamp) = 1
),
placed AS (
    SELECT day AS date, data_volume_mb, coalesce(
        last_value(known IGNORE NULLS) OVER (PARTITION BY tower_id ORDER BY seconds),
        last_value(known IGNORE NULLS) OVER (PARTITION BY tower_id ORDER BY seconds DESC), 'NONE') AS region
    FROM kept
),
sides AS (
    SELECT date, region, data_volume_mb, true AS published FROM silver, period WHERE date BETWEEN first_day AND last_day
    UNION ALL SELECT date, region, data_volume_mb, false FROM placed
)
SELECT date, region, count(*) FILTER (published) AS published_records,
    coalesce(sum(data_volume_mb) FILTER (published), 0) AS published_mb,
    count(*) FILTER (NOT published) AS restated_records,
    coalesce(sum(data_volume_mb) FILTER (NOT published), 0) AS restated_mb
FROM sides GROUP BY date, region
