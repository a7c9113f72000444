WITH $settled,
silences AS (
    SELECT tower_id, region, hour_start + INTERVAL 1 HOUR AS gap_start,
        lead(hour_start) OVER (PARTITION BY tower_id ORDER BY timestamp) AS resumes,
        coalesce(resumes, CAST(last_day + 1 AS TIMESTAMP)) AS gap_end
    FROM settled
)
SELECT tower_id, gap_start, gap_end, CAST(date_diff('hour', gap_start, gap_end) AS INTEGER) AS silent_hours,
    resumes IS NULL AS ongoing, region
FROM silences WHERE silent_hours >= 2
