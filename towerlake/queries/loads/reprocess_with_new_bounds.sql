WITH $raw,
winners AS (
    SELECT processing_date,
        min(source_order) FILTER (broken_rule IS NULL) AS old_row,
        min(source_order) FILTER (tower_id IS NOT NULL AND timestamp IS NOT NULL AND data_volume_mb >= 0
            AND signal_strength BETWEEN -120 AND 100) AS new_row
    FROM typed GROUP BY processing_date, tower_id, timestamp
)
SELECT processing_date, count(old_row) AS old_rows, count(new_row) AS new_rows,
    count(new_row) FILTER (old_row IS NULL) AS gained_keys, count(old_row) FILTER (new_row IS NULL) AS lost_keys,
    count(*) FILTER (old_row <> new_row) AS changed_rows
FROM winners GROUP BY processing_date
