WITH $settled,
grid AS (
    SELECT DISTINCT unnest(['NORTH', 'SOUTH', 'EAST', 'WEST']) AS region, CAST(hour_start AS DATE) AS date
    FROM period_hours
),
days AS (
    SELECT region, date, coalesce(sum(data_volume_mb), 0) / 1024 AS volume
    FROM grid LEFT JOIN settled USING (region, date) GROUP BY ALL
)
SELECT region, date, volume AS data_volume_gb,
    CASE WHEN row_number() OVER by_day >= 7 THEN avg(volume) OVER (by_day ROWS 6 PRECEDING) END AS avg_7d_gb,
    volume / nullif(lag(volume, 7) OVER by_day, 0) AS week_ratio, sum(volume) OVER by_day AS running_gb
FROM days WINDOW by_day AS (PARTITION BY region ORDER BY date)
