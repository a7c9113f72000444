WITH bronze AS (
    SELECT * FROM raw_readings WHERE processing_date NOT IN (SELECT processing_date FROM resent_readings)
    UNION ALL BY NAME
    SELECT * FROM resent_readings
),
$cleaning, $gold
SELECT * FROM daily
