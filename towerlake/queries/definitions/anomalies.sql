fences AS (SELECT processing_date, $fence AS upper_fence FROM typed GROUP BY ALL),
anomalies AS (
    SELECT *, CASE WHEN data_volume_mb IS NULL THEN 'null' WHEN data_volume_mb < 0 THEN 'negative' ELSE 'high' END
        AS kind,
        CAST(row_number() OVER (PARTITION BY processing_date ORDER BY source_order) AS INTEGER) AS position
    FROM typed JOIN fences USING (processing_date)
    WHERE upper_fence IS NOT NULL AND (data_volume_mb IS NULL OR data_volume_mb < 0 OR data_volume_mb > upper_fence)
)
