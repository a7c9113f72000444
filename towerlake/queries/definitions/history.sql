-- The history as silver, with UTC times.
silver AS (
    SELECT * EXCLUDE (utc_time) REPLACE (utc_time AS event_time),
        CAST(utc_time AS DATE) AS date, CAST(hour(utc_time) AS INTEGER) AS hour,
        date_trunc('hour', utc_time) AS hour_start
    FROM (SELECT *, make_timestamp(epoch_us(event_time)) AS utc_time FROM reading_history)
)
