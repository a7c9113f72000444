WITH $raw, $cells
SELECT * FROM null_rates
