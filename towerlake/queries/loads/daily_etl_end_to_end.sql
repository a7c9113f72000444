WITH $requests, $usable_files, $gold
SELECT * FROM hourly WHERE processing_date IN (SELECT processing_date FROM requests)
