-- From a table named judged: what each layer holds of each batch.
layer_totals AS (
    SELECT processing_date, count(*) AS bronze_rows, count(*) FILTER (reason IS NULL) AS silver_rows,
        coalesce(sum(data_volume_mb) FILTER (reason IS NULL AND event_time IS NOT NULL), 0) AS gold_mb
    FROM judged GROUP BY processing_date
)
