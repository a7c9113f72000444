WITH $settled,
grid AS (SELECT unnest(['NORTH', 'SOUTH', 'EAST', 'WEST']) AS region, hour_start FROM period_hours),
hours AS (
    SELECT region, hour_start, coalesce(sum(data_volume_mb), 0) AS volume
    FROM grid LEFT JOIN settled USING (region, hour_start) GROUP BY ALL
),
compared AS (
    SELECT *, median(volume) OVER (PARTITION BY region, hour(hour_start), isodow(hour_start) > 5) AS baseline_mb
    FROM hours
)
SELECT region, hour_start, volume AS data_volume_mb, baseline_mb,
    CASE WHEN volume > baseline_mb THEN 'surge' ELSE 'drop' END AS kind
FROM compared WHERE baseline_mb > 0 AND (volume > 2 * baseline_mb OR volume < baseline_mb / 2)
