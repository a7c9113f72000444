WITH RECURSIVE $raw,
passes AS (
    SELECT DISTINCT processing_date, -1 AS rounds, CAST('inf' AS DOUBLE) AS ceiling, CAST(NULL AS DOUBLE) AS fence,
        false AS holds
    FROM silver
    UNION ALL
    SELECT processing_date, rounds + 1, $fence + 0.000001, $fence, max(data_volume_mb) <= $fence + 0.000001
    FROM passes JOIN silver USING (processing_date)
    WHERE NOT holds AND data_volume_mb <= ceiling
    GROUP BY processing_date, rounds
),
outcomes AS (
    SELECT processing_date, max(rounds) AS rounds, arg_max(fence, rounds) AS final_fence, min(ceiling) AS ceiling
    FROM passes GROUP BY ALL
)
SELECT processing_date, rounds, final_fence,
    count(*) FILTER (data_volume_mb <= ceiling) AS kept_rows,
    sum(data_volume_mb) FILTER (data_volume_mb <= ceiling) AS kept_mb,
    count(*) FILTER (data_volume_mb > ceiling) AS removed_rows,
    coalesce(sum(data_volume_mb) FILTER (data_volume_mb > ceiling), 0) AS removed_mb
FROM outcomes JOIN silver USING (processing_date) GROUP BY ALL
