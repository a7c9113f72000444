counts AS (
    SELECT processing_date, count(*) AS initial_count, count(*) FILTER (reason IS NULL) AS final_count,
        count(reason) AS removed_count,
        count(*) FILTER (signal_strength IS NULL OR signal_strength NOT BETWEEN -150 AND 50)
            AS signal_out_of_range_count
    FROM judged GROUP BY ALL
)
