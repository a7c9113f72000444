WITH $raw,
readings AS (
    SELECT processing_date, count(*) FILTER (broken_rule IS NULL) AS copies,
        count(DISTINCT (region, signal_strength, data_volume_mb)) FILTER (broken_rule IS NULL) AS versions
    FROM typed GROUP BY processing_date, tower_id, timestamp
)
SELECT processing_date, CAST(sum(greatest(copies - 1, 0)) AS BIGINT) AS duplicate_count,
    count(*) FILTER (copies > 1) AS repeated_keys, count(*) FILTER (versions > 1) AS conflicting_keys,
    max(copies) AS max_copies
FROM readings GROUP BY processing_date
