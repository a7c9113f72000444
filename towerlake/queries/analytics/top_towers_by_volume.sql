WITH $settled,
towers AS (
    SELECT date, region, tower_id, sum(data_volume_mb) AS volume FROM settled
    WHERE region IN $known_regions GROUP BY ALL
)
SELECT date, region,
    CAST(row_number() OVER (PARTITION BY date, region ORDER BY round(volume, 4) DESC, tower_id) AS INTEGER) AS rank,
    tower_id, volume AS data_volume_mb, volume / nullif(sum(volume) OVER (PARTITION BY date, region), 0) AS region_share
FROM towers QUALIFY rank <= 10
