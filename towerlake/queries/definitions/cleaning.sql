-- From a table named bronze: its rows typed, judged, and kept as silver.
numerals AS (
    SELECT *, list_transform(
        [tower_id, timestamp, signal_strength, data_volume_mb],
        lambda text: nullif(regexp_extract(
            text, '(?i)^[ \t\n\v\f\r]*([+-]?((\d+\.?\d*|\.\d+)(e[+-]?\d+)?|inf(inity)?))[ \t\n\v\f\r]*$', 1), '')
    ) AS numeral
    FROM bronze
),
numbers AS (
    SELECT * EXCLUDE (numeral) REPLACE (
            CASE WHEN TRY_CAST(numeral[1] AS DECIMAL(38, 18)) % 1 = 0
                 THEN TRY_CAST(TRY_CAST(numeral[1] AS DECIMAL(38, 18)) AS BIGINT) END AS tower_id,
            CASE WHEN TRY_CAST(numeral[2] AS DECIMAL(38, 18)) % 1 = 0
                 THEN TRY_CAST(TRY_CAST(numeral[2] AS DECIMAL(38, 18)) AS BIGINT) END AS timestamp,
            CAST(numeral[3] AS DOUBLE) + 0 AS signal_strength,
            CAST(numeral[4] AS DOUBLE) + 0 AS data_volume_mb,
            CASE WHEN coalesce(region, '') IN $missing_tokens THEN 'NONE'
                 ELSE upper(regexp_replace(region, '^[\t-\r\x{85}\pZ]+|[\t-\r\x{85}\pZ]+$', '', 'g')) END AS region),
        tower_id AS raw_tower_id, region AS raw_region, timestamp AS raw_timestamp,
        signal_strength AS raw_signal_strength, data_volume_mb AS raw_data_volume_mb
    FROM numerals
),
typed AS (
    SELECT *,
        CASE WHEN timestamp BETWEEN -9223372036 AND 9223372036 THEN make_timestamp(timestamp * 1000000) END
            AS event_time,
        CAST(event_time AS DATE) AS date,
        CAST(hour(event_time) AS INTEGER) AS hour,
        CASE WHEN tower_id IS NULL OR timestamp IS NULL OR signal_strength IS NULL OR data_volume_mb IS NULL
                  THEN 'null_value'
             WHEN data_volume_mb < 0 THEN 'negative_volume'
             WHEN signal_strength NOT BETWEEN -150 AND 50 THEN 'signal_out_of_range' END AS broken_rule
    FROM numbers
),
judged AS (
    SELECT *,
        min(source_order) FILTER (broken_rule IS NULL)
            OVER (PARTITION BY processing_date, tower_id, timestamp) AS first_order,
        coalesce(broken_rule, CASE WHEN source_order > first_order THEN 'duplicate' END) AS reason
    FROM typed
),
silver AS (SELECT * FROM judged WHERE reason IS NULL)
