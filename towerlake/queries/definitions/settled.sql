$history,
-- Each reading of the period once, as it was last delivered.
period AS (SELECT min(processing_date) AS first_day, max(processing_date) AS last_day FROM silver),
period_hours AS (
    SELECT unnest(range(CAST(first_day AS TIMESTAMP), CAST(last_day + 1 AS TIMESTAMP), INTERVAL 1 HOUR)) AS hour_start
    FROM period
),
settled AS (
    SELECT *, (SELECT first_day FROM period) AS first_day, (SELECT last_day FROM period) AS last_day
    FROM silver
    WHERE date BETWEEN (SELECT first_day FROM period) AND (SELECT last_day FROM period)
    QUALIFY row_number() OVER (PARTITION BY tower_id, timestamp ORDER BY processing_date DESC) = 1
)
