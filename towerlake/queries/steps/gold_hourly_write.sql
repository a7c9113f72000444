WITH $history, $gold
SELECT * FROM hourly
