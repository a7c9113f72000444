WITH $raw
SELECT tower_id, count(*) AS readings, count(*) FILTER (reason = 'null_value') AS null_value,
    count(*) FILTER (reason = 'negative_volume') AS negative_volume,
    count(*) FILTER (reason = 'signal_out_of_range') AS signal_out_of_range,
    count(*) FILTER (reason = 'duplicate') AS duplicate, count(*) FILTER (reason IS NULL) AS kept,
    100 * kept / readings AS kept_pct
FROM judged WHERE tower_id IS NOT NULL GROUP BY tower_id
