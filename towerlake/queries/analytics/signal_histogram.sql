WITH $settled,
bands AS (
    SELECT region, CAST(floor(signal_strength / 5) * 5 AS INTEGER) AS band_start, count(*) AS readings,
        sum(data_volume_mb) AS data_volume_mb
    FROM settled GROUP BY ALL
)
SELECT *, readings / sum(readings) OVER in_region AS share,
    sum(readings) OVER (in_region ORDER BY band_start) / sum(readings) OVER in_region AS cumulative_share
FROM bands WINDOW in_region AS (PARTITION BY region)
