WITH $raw, $counts
SELECT processing_date, signal_out_of_range_count FROM counts
