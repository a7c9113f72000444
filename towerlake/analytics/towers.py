"""Per-tower analytics: daily summaries, volume outliers, weak-signal episodes, stuck sensors and signal trends."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    max_by,
    regr_intercept,
    regr_slope,
    sqrt,
    struct,
    when,
)

from towerlake.functions import utc
from towerlake.operators import fences, gold, runs
from towerlake.operators.history import History, busiest_hour_ordering
from towerlake.operators.joins import SkewSafeLookup
from towerlake.settings import DEFAULT_SETTINGS, Settings

# A linear regression on fewer readings always fits exactly, so the result is not meaningful.
MIN_TREND_READINGS = 3


def daily_summary(history: History) -> DataFrame:
    """Aggregate the daily gold metrics for each tower, including its peak hour by data volume."""
    hour = col("hour")
    volume = col("total_data_volume_mb")
    hourly_groups = history.readings.groupBy(
        "tower_id", "date", utc.hour_of_day(col("epoch_hour")).alias("hour")
    )
    peak = max_by(
        struct(hour.alias("peak_hour"), volume.alias("peak_volume_mb")),
        busiest_hour_ordering(volume, hour),
    )
    return (
        hourly_groups.agg(*gold.hourly_measures())
        .groupBy("tower_id", "date")
        .agg(*gold.daily_measures(), peak.alias("peak"))
        .select("*", "peak.*")
        .drop("peak")
    )


def volume_anomalies(
    history: History, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return readings whose data volume exceeds their tower's upper outlier fence.

    Fences are computed per tower to catch outliers that a single network-wide threshold would miss.
    """
    fences_df = fences.compute_volume_fences(
        history.readings, ["tower_id"], settings
    ).select("tower_id", "upper_fence")
    return (
        SkewSafeLookup(fences_df, ["tower_id"])
        .join(history.readings, spread_by="timestamp")
        .filter(col("data_volume_mb") > col("upper_fence"))
        .select("tower_id", "timestamp", "event_time", "data_volume_mb", "upper_fence")
    )


def weak_signal_episodes(
    history: History, below_dbm: float = -110.0, min_hours: int = 2
) -> DataFrame:
    """Find runs of consecutive hours in which all of a tower's readings are below ``below_dbm``.

    Return one row per episode lasting at least ``min_hours``, with its total data volume.
    """
    hour = col("epoch_hour")
    weak_hours_df = history.tower_hours().filter(col("max_signal") < below_dbm)
    return (
        history.spread(weak_hours_df, "tower_id")
        .withColumn("episode", runs.consecutive_hours_group_id("tower_id"))
        .groupBy("tower_id", "episode")
        .agg(
            utc.hour_start(F.min(hour)).alias("episode_start"),
            utc.hour_start(F.max(hour) + 1).alias("episode_end"),
            count("*").cast("int").alias("hours"),
            F.min("min_signal").alias("min_signal"),
            F.sum("data_volume_mb").alias("data_volume_mb"),
        )
        .filter(col("hours") >= min_hours)
        .drop("episode")
    )


def stuck_value_runs(history: History, min_readings: int = 4) -> DataFrame:
    """Detect stuck sensors by finding runs of consecutive readings with identical signal and volume values."""
    measure_cols = ("signal_strength", "data_volume_mb")
    return runs.find_equal_value_runs(
        history.readings, measure_cols, min_readings, history.size
    ).select(
        "tower_id",
        col("first_time").alias("run_start"),
        col("last_time").alias("run_end"),
        "readings",
        *measure_cols,
    )


def signal_trend(history: History) -> DataFrame:
    """Fit a per-tower least-squares regression of signal strength on days since the period start, with its RMSE."""
    signal = col("signal_strength")
    elapsed_days = (
        col("timestamp") - history.period.first_hour * utc.SECONDS_PER_HOUR
    ) / utc.SECONDS_PER_DAY
    reading_count = count("*")
    coefficients = {
        "slope_db_per_day": regr_slope(signal, elapsed_days),
        "start_signal": regr_intercept(signal, elapsed_days),
    }
    trends_df = history.readings.groupBy("tower_id").agg(
        reading_count.alias("readings"),
        *(
            when(reading_count >= MIN_TREND_READINGS, expr).alias(name)
            for name, expr in coefficients.items()
        ),
    )
    # Compute residuals directly: total minus explained variance suffers catastrophic cancellation on steep slopes.
    residual = signal - col("start_signal") - col("slope_db_per_day") * elapsed_days
    joined_df = SkewSafeLookup(trends_df, ["tower_id"]).join(
        history.readings, spread_by="timestamp"
    )
    return joined_df.groupBy(*trends_df.columns).agg(
        sqrt(avg(residual * residual)).alias("rmse")
    )
