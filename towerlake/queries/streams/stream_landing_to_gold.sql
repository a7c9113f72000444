WITH $usable_files, $gold
SELECT * FROM daily
