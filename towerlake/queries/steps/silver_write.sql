WITH bronze AS (SELECT * FROM resent_readings), $cleaning
SELECT processing_date, count(*) FILTER (reason IS NULL) AS row_count FROM judged GROUP BY ALL
