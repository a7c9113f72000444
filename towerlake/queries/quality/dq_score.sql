WITH $raw, $counts
SELECT processing_date, initial_count, final_count, floor(1000 * final_count / initial_count + 0.5) / 10 AS score
FROM counts
