WITH $history,
marked AS (
    SELECT *, date_diff('second', lag(event_time) OVER (PARTITION BY tower_id ORDER BY event_time), event_time) > 5400
        AS resumed
    FROM (SELECT DISTINCT tower_id, event_time FROM silver WHERE event_time IS NOT NULL)
),
numbered AS (SELECT *, count(*) FILTER (resumed) OVER (PARTITION BY tower_id ORDER BY event_time) AS spell FROM marked)
SELECT tower_id, min(event_time) AS spell_start, max(event_time) AS spell_end, count(*) AS readings
FROM numbered GROUP BY tower_id, spell
