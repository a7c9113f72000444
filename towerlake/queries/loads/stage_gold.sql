WITH $history, $gold
SELECT * FROM daily
