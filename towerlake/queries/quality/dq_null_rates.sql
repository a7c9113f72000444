WITH $raw, $cells
SELECT * EXCLUDE (warn) FROM null_rates
