WITH limits (table_name, column_name, is_missing, threshold, multiplier) AS (
    VALUES ('events', 'user_id', false, 1, NULL), ('events', 'event_type', false, 1, NULL),
        ('events', 'value', false, 1, 1.5), ('events', 'Props', true, 1, NULL), ('events', 'region', true, 1, NULL),
        ('reading_history', 'tower_id', false, 5, NULL), ('reading_history', 'event_time', false, 5, NULL),
        ('reading_history', 'data_volume_mb', false, 5, 3), ('reading_history', 'hour', true, 5, NULL)
),
cells AS (
    SELECT 'events' AS table_name, unnest(['user_id', 'event_type', 'value']) AS column_name,
        unnest([user_id IS NULL, event_type IS NULL, coalesce(isnan(value), true)]) AS is_null,
        CASE WHEN NOT isnan(value) THEN value END AS number
    FROM events
    UNION ALL
    SELECT 'reading_history', unnest(['tower_id', 'event_time', 'data_volume_mb']),
        unnest([tower_id IS NULL, event_time IS NULL, coalesce(isnan(data_volume_mb), true)]),
        CASE WHEN NOT isnan(data_volume_mb) THEN data_volume_mb END
    FROM reading_history
),
fences AS (
    SELECT table_name, column_name, is_missing, threshold, multiplier, quantile_cont(number, 0.75)
        + multiplier * (quantile_cont(number, 0.75) - quantile_cont(number, 0.25)) AS upper_fence
    FROM limits LEFT JOIN cells USING (table_name, column_name) GROUP BY 1, 2, 3, 4, 5
)
SELECT table_name, column_name, is_missing, CASE WHEN NOT is_missing THEN count(*) FILTER (is_null) END AS nulls,
    100 * nulls / greatest(count(is_null), 1) AS null_pct, 100 * nulls > threshold * count(is_null) AS warn,
    upper_fence, CASE WHEN multiplier IS NOT NULL
        THEN count(*) FILTER (upper_fence IS NOT NULL AND (is_null OR number < 0 OR number > upper_fence))
    END AS anomalies
FROM fences LEFT JOIN cells USING (table_name, column_name)
GROUP BY table_name, column_name, is_missing, threshold, multiplier, upper_fence
