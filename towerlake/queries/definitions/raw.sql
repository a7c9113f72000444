bronze AS (SELECT * FROM raw_readings),
$cleaning
