WITH $settled,
points AS (SELECT tower_id, signal_strength AS signal, (timestamp - epoch(first_day)) / 86400 AS day FROM settled),
lines AS (
    SELECT tower_id, regr_slope(signal, day) AS slope, regr_intercept(signal, day) AS intercept
    FROM points GROUP BY ALL HAVING count(*) >= 3
)
SELECT tower_id, count(*) AS readings, slope AS slope_db_per_day, intercept AS start_signal,
    sqrt(avg((signal - intercept - slope * day) ^ 2)) AS rmse
FROM points LEFT JOIN lines USING (tower_id) GROUP BY ALL
