WITH $settled
SELECT CASE WHEN grouping(date) = 0 THEN 'day' WHEN grouping(week) = 0 THEN 'week' ELSE 'period' END AS grain,
    CASE WHEN grouping(name) = 0 THEN 'region' ELSE 'network' END AS scope,
    coalesce(date, week, first_day) AS start_date, coalesce(name, 'ALL') AS region,
    sum(data_volume_mb) / 1024 AS data_volume_gb, avg(signal_strength) AS avg_signal_strength, count(*) AS readings,
    count(DISTINCT tower_id) AS towers
FROM (SELECT * EXCLUDE (region), region AS name, CAST(date_trunc('week', date) AS DATE) AS week FROM settled)
GROUP BY GROUPING SETS ((date, name), (date), (week, name), (week), (first_day, name), (first_day))
