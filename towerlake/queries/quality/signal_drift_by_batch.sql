WITH $raw,
batches AS (
    SELECT processing_date, count(*) FILTER (reason IS NULL) AS readings,
        avg(signal_strength) FILTER (reason IS NULL) AS avg_signal_strength
    FROM judged GROUP BY ALL
),
steps AS (
    SELECT processing_date, signal_strength, count(*) / readings AS step
    FROM silver JOIN batches USING (processing_date) GROUP BY processing_date, signal_strength, readings
    UNION ALL
    SELECT unnest((SELECT list(processing_date) FROM batches)), signal_strength, -count(*) / sum(count(*)) OVER ()
    FROM reading_history GROUP BY signal_strength
),
gaps AS (
    SELECT processing_date, abs(sum(step) OVER (PARTITION BY processing_date ORDER BY signal_strength)) AS gap
    FROM steps
)
SELECT processing_date, readings, avg_signal_strength,
    CASE WHEN readings > 0 AND EXISTS (SELECT 1 FROM reading_history) THEN max(gap) END AS distance
FROM batches LEFT JOIN gaps USING (processing_date) GROUP BY processing_date, readings, avg_signal_strength
