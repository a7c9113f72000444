WITH $requests, $usable_files, $cells,
loaded AS (
    SELECT processing_date FROM daily_files
    WHERE status = 'usable' AND processing_date IN (SELECT processing_date FROM requests)
),
measured AS (
    SELECT processing_date, 'null_pct_' || column_name AS metric, pct AS value FROM null_rates
    UNION ALL SELECT processing_date, 'bad_type_values', count(*) FILTER (is_present AND is_null) FROM cells GROUP BY 1
    UNION ALL SELECT processing_date, 'lag_days', processing_date - max(date) FILTER (date <= processing_date)
        FROM typed GROUP BY 1
    UNION ALL SELECT processing_date, 'duplicate_rows', count(*) FILTER (reason = 'duplicate') FROM judged GROUP BY 1
    UNION ALL SELECT processing_date, 'gold_records', count(event_time) FROM silver GROUP BY 1
),
limits (metric, warn_above) AS (
    VALUES ('null_pct_tower_id', 5), ('null_pct_timestamp', 5), ('null_pct_signal_strength', 5),
        ('null_pct_data_volume_mb', 5), ('bad_type_values', 0), ('lag_days', 1), ('duplicate_rows', 0),
        ('gold_records', 'infinity'::DOUBLE)
),
checks AS (
    SELECT processing_date, metric, warn_above,
        CASE metric WHEN 'lag_days' THEN value ELSE coalesce(value, 0) END AS value
    FROM loaded CROSS JOIN limits LEFT JOIN measured USING (processing_date, metric)
)
SELECT processing_date, metric, value, coalesce(value > warn_above, true) AS warn,
    lag(value) OVER (PARTITION BY metric ORDER BY processing_date) AS previous_value
FROM checks
