WITH $requests, $usable_files, $gold
SELECT * FROM daily
WHERE processing_date = (
    SELECT processing_date FROM requests WHERE run_type = 'scheduled' AND processing_date IS NOT NULL
    ORDER BY requested_at DESC, request_id DESC LIMIT 1)
