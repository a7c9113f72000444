"""Traffic and signal metrics by region."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count_distinct,
    explode,
    floor,
    inline,
    lag,
    lit,
    max_by,
    percentile,
    pmod,
    row_number,
    struct,
    trunc,
    try_divide,
    when,
)

from towerlake.functions import utc
from towerlake.functions.values import is_known_region
from towerlake.operators.gold import MB_PER_GB
from towerlake.operators.history import History, busiest_hour_ordering
from towerlake.operators.joins import per_day
from towerlake.schemas import KNOWN_REGIONS

DAYS_PER_WEEK = 7


def kpi_rollup(history: History) -> DataFrame:
    """Roll up traffic, mean signal, readings and distinct towers by day, week and period, per region and overall."""
    tower_days_df = history.readings.groupBy("tower_id", "date", "region").agg(
        F.sum("data_volume_mb").alias("volume"),
        F.sum("signal_strength").alias("signal"),
        F.count("*").alias("readings"),
    )
    grain_starts = {
        "day": col("date"),
        "week": trunc("date", "week"),
        "period": lit(history.period.first_day),
    }
    scopes = {"region": col("region"), "network": lit("ALL")}
    grouping_sets = [
        struct(
            lit(grain).alias("grain"),
            lit(scope).alias("scope"),
            start.alias("start_date"),
            region.alias("region"),
        )
        for grain, start in grain_starts.items()
        for scope, region in scopes.items()
    ]
    return (
        tower_days_df.select(
            inline(array(*grouping_sets)), "tower_id", "volume", "signal", "readings"
        )
        .groupBy("grain", "scope", "start_date", "region")
        .agg(
            (F.sum("volume") / MB_PER_GB).alias("data_volume_gb"),
            (F.sum("signal") / F.sum("readings")).alias("avg_signal_strength"),
            F.sum("readings").alias("readings"),
            count_distinct("tower_id").alias("towers"),
        )
    )


def hourly_grid(history: History) -> DataFrame:
    """Return a dense hourly series with a volume column per known region, one for all others, and a tower count."""
    region = col("region")
    conditions = {f"{name.lower()}_mb": region == name for name in KNOWN_REGIONS} | {
        "other_mb": ~is_known_region(region)
    }
    volumes = [
        F.sum(when(condition, col("data_volume_mb"))).alias(name)
        for name, condition in conditions.items()
    ]
    totals_df = (
        history.tower_hours(*volumes)
        .groupBy("epoch_hour")
        .agg(
            *(F.sum(name).alias(name) for name in conditions),
            F.count("*").alias("towers"),
        )
    )
    grid_df = history.hours().join(totals_df, "epoch_hour", "left").fillna(0)
    return grid_df.select(
        utc.hour_start(col("epoch_hour")).alias("hour_start"), *conditions, "towers"
    )


def busy_hours(history: History) -> DataFrame:
    """Return the busiest hour per region and day, with its share of the day's traffic."""
    hourly_df = history.readings.groupBy(
        "date", "region", utc.hour_of_day(col("epoch_hour")).alias("busy_hour")
    ).agg(
        F.sum("data_volume_mb").alias("busy_volume_mb"),
        avg("signal_strength").alias("busy_avg_signal"),
    )
    ordering = busiest_hour_ordering(col("busy_volume_mb"), col("busy_hour"))
    busiest = max_by(struct("busy_hour", "busy_volume_mb", "busy_avg_signal"), ordering)
    return (
        hourly_df.groupBy("date", "region")
        .agg(
            busiest.alias("busiest"),
            F.sum("busy_volume_mb").alias("daily_data_volume_mb"),
        )
        .select("date", "region", "busiest.*", "daily_data_volume_mb")
        .withColumn("busy_share", try_divide("busy_volume_mb", "daily_data_volume_mb"))
    )


def traffic_trend(history: History) -> DataFrame:
    """Return daily traffic per known region with a 7-day moving average, week-over-week ratio and running total."""
    region_window = Window.partitionBy("region").orderBy("date")
    week_window = region_window.rowsBetween(1 - DAYS_PER_WEEK, Window.currentRow)
    volume_gb = col("data_volume_mb") / MB_PER_GB
    return _zero_filled_region_volumes(history, history.days()).select(
        "region",
        "date",
        volume_gb.alias("data_volume_gb"),
        when(
            F.count("*").over(week_window) == DAYS_PER_WEEK,
            avg(volume_gb).over(week_window),
        ).alias("avg_7d_gb"),
        try_divide(volume_gb, lag(volume_gb, DAYS_PER_WEEK).over(region_window)).alias(
            "week_ratio"
        ),
        F.sum(volume_gb).over(region_window).alias("running_gb"),
    )


def traffic_anomalies(history: History, factor: float = 2.0) -> DataFrame:
    """Return the hours in which a known region's traffic deviated from its baseline by more than ``factor`` times.

    The baseline is the median for that hour of day, computed separately for weekdays and weekends. Hours without
    readings count as zero.
    """
    hour = col("epoch_hour")
    volume = col("data_volume_mb")
    baseline = col("baseline_mb")
    baseline_window = Window.partitionBy(
        "region", utc.hour_of_day(hour), utc.is_weekend(utc.epoch_hour_to_date(hour))
    )
    anomaly_type = when(volume > baseline * factor, "surge").when(
        volume < baseline / factor, "drop"
    )
    return (
        _zero_filled_region_volumes(history, history.hours())
        .withColumn("baseline_mb", percentile(volume, 0.5).over(baseline_window))
        .select(
            "region",
            utc.hour_start(hour).alias("hour_start"),
            volume,
            baseline,
            anomaly_type.alias("kind"),
        )
        .filter((baseline > 0) & col("kind").isNotNull())
    )


def top_towers(history: History, count: int = 10) -> DataFrame:
    """Return the top ``count`` towers by traffic per day and known region, with their share of the region's total."""
    group_keys = ["date", "region"]
    volume = col("data_volume_mb")
    towers_df = (
        _filter_known_regions(history)
        .groupBy("tower_id", *group_keys)
        .agg(F.sum(volume).alias("data_volume_mb"))
    )
    totals_df = towers_df.groupBy(*group_keys).agg(F.sum(volume).alias("region_mb"))
    # Filtering on the row number lets each task shuffle only its local top N rows.
    rank = row_number().over(
        Window.partitionBy(*group_keys).orderBy(F.round(volume, 4).desc(), "tower_id")
    )
    top_towers_df = towers_df.withColumn("rank", rank).filter(col("rank") <= count)
    return top_towers_df.join(per_day(totals_df), group_keys).select(
        *group_keys,
        "rank",
        "tower_id",
        volume,
        try_divide(volume, "region_mb").alias("region_share"),
    )


def signal_histogram(history: History, band_db: int = 5) -> DataFrame:
    """Return readings and traffic per region and signal band, with each band's share and cumulative share."""
    signal = floor("signal_strength")
    band_start = (signal - pmod(signal, lit(band_db))).cast("int").alias("band_start")
    bands_df = history.readings.groupBy("region", band_start).agg(
        F.count("*").alias("readings"), F.sum("data_volume_mb").alias("data_volume_mb")
    )
    region_window = Window.partitionBy("region")
    region_total = F.sum("readings").over(region_window)
    return bands_df.withColumns(
        {
            "share": col("readings") / region_total,
            "cumulative_share": F.sum("readings").over(
                region_window.orderBy("band_start")
            )
            / region_total,
        }
    )


def _filter_known_regions(history: History) -> DataFrame:
    return history.readings.filter(is_known_region(col("region")))


def _zero_filled_region_volumes(history: History, calendar_df: DataFrame) -> DataFrame:
    """Return the volume for every known region and row of a single-column calendar, filling gaps with zero."""
    keys = ["region", *calendar_df.columns]
    volumes_df = (
        _filter_known_regions(history)
        .groupBy(*keys)
        .agg(F.sum("data_volume_mb").alias("data_volume_mb"))
    )
    grid_df = calendar_df.withColumn("region", explode(lit(list(KNOWN_REGIONS))))
    return grid_df.join(volumes_df, keys, "left").fillna({"data_volume_mb": 0.0})
