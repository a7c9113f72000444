WITH $raw, $gold
SELECT * FROM daily
