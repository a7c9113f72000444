WITH $raw, $gold
SELECT * FROM hourly
