WITH $raw, $cells,
figures AS (
    SELECT processing_date, count(*) AS rows_seen, count(*) FILTER (broken_rule IS NULL) AS valid_rows,
        count(*) FILTER (signal_strength IS NULL OR signal_strength NOT BETWEEN -150 AND 50)
            AS signal_out_of_range_count,
        count(*) FILTER (data_volume_mb < 0) AS negative_volumes
    FROM typed GROUP BY ALL
)
SELECT figures.*, column_name AS worst_column, pct AS worst_null_pct, warn
FROM figures JOIN null_rates USING (processing_date)
WHERE column_name <> 'region'
QUALIFY row_number() OVER (PARTITION BY processing_date ORDER BY nulls DESC, list_position($required, column_name)) = 1
