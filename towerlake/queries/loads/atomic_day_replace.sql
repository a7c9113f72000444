WITH first_delivery AS (WITH $raw, $layer_totals SELECT * FROM layer_totals),
second_delivery AS (
    WITH bronze AS (SELECT * FROM resent_readings), $cleaning, $layer_totals SELECT * FROM layer_totals
),
phases (phase, has_new_bronze, has_new_silver) AS (
    VALUES ('before', false, false), ('overlapping', false, false), ('failed', true, false), ('after', true, true)
)
SELECT phase, processing_date,
    coalesce(CASE WHEN has_new_bronze THEN new.bronze_rows END, old.bronze_rows, 0) AS bronze_rows,
    coalesce(CASE WHEN has_new_silver THEN new.silver_rows END, old.silver_rows, 0) AS silver_rows,
    coalesce(CASE WHEN has_new_silver THEN new.gold_mb END, old.gold_mb, 0) AS hourly_mb,
    hourly_mb AS daily_mb
FROM phases, first_delivery AS old FULL JOIN second_delivery AS new USING (processing_date)
