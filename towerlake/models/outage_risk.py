"""Day-ahead prediction of tower outage risk."""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import array_max, col, count, greatest, lit, size, unix_date

from towerlake.analytics.availability import build_tower_calendar
from towerlake.functions import utc
from towerlake.operators.history import History
from towerlake.operators.joins import per_day
from towerlake.sources.scratch import materialize

# A day is "short" if the tower reports in at most this many hours.
SHORT_DAY_HOURS = 20
# Band boundaries for consecutive silent hours as of midnight: 0, 1, 2-23, 24-47 and 48 or more.
SILENCE_BANDS = (1, 2, 24, 48)
# Weight of the network-wide rate as a prior, in days of tower history.
NETWORK_PRIOR_WEIGHT = 1.0
# Pseudo-count that shrinks each silence band's lift toward zero.
BAND_PRIOR_WEIGHT = 5.0


def estimate_outage_risk(history: History, days: int = 7) -> DataFrame:
    """Return each tower's ``risk`` of a short day and the outcome ``was_short`` for the period's last ``days`` days.

    Risk is predicted as of the preceding midnight. The base rate is the tower's fraction of short days, shrunk toward
    the network rate. It is then raised by the lift observed for towers in the same silence band at midnight. All
    estimates use earlier days only.
    """
    features = materialize(_build_daily_features(history))
    short_flag = col("short")
    base_rate = col("rate")

    # An unpartitioned window is safe here because there is only one row per day.
    network_window = _preceding_days_window(Window.partitionBy())
    network_rates = (
        features.groupBy("date")
        .agg(F.sum(short_flag).alias("short"), count("*").alias("towers"))
        .select(
            "date",
            (
                F.sum(short_flag).over(network_window)
                / F.sum("towers").over(network_window)
            ).alias("network_rate"),
        )
    )
    days_before = col("days_before")
    smoothed_rate = (
        col("short_before") + col("network_rate") * NETWORK_PRIOR_WEIGHT
    ) / (days_before + NETWORK_PRIOR_WEIGHT)
    tower_rates = (
        features.filter(days_before > 0)
        .join(per_day(network_rates), "date")
        .withColumn("rate", smoothed_rate)
    )

    band_window = _preceding_days_window(Window.partitionBy("silence"))
    lift = F.sum("excess").over(band_window) / (
        F.sum("room").over(band_window) + BAND_PRIOR_WEIGHT
    )
    band_lifts = (
        tower_rates.groupBy("silence", "date")
        .agg(
            F.sum(short_flag - base_rate).alias("excess"),
            F.sum(1 - base_rate).alias("room"),
        )
        .select("silence", "date", greatest(lift, lit(0.0)).alias("lift"))
    )
    return (
        tower_rates.filter(col("date") >= history.period.last(days).first_day)
        .join(per_day(band_lifts), ["silence", "date"])
        .select(
            "tower_id",
            "date",
            (base_rate + (1 - base_rate) * col("lift")).alias("risk"),
            (short_flag == 1).alias("was_short"),
        )
    )


def _build_daily_features(history: History) -> DataFrame:
    """Build one row per tower and day with the short-day label and the features known at the start of that day."""
    tower_window = _preceding_days_window(Window.partitionBy("tower_id"))
    day_start_hour = unix_date("date") * utc.HOURS_PER_DAY
    silent_hours = (
        day_start_hour
        - 1
        - F.max(day_start_hour + array_max("hours")).over(tower_window)
    )
    short_flag = (size("hours") <= SHORT_DAY_HOURS).cast("int")
    return build_tower_calendar(history, to_period_end=True).select(
        "tower_id",
        "date",
        short_flag.alias("short"),
        F.sum(short_flag).over(tower_window).alias("short_before"),
        count("*").over(tower_window).alias("days_before"),
        _silence_band(silent_hours).alias("silence"),
    )


def _preceding_days_window(window: WindowSpec) -> WindowSpec:
    return window.orderBy("date").rowsBetween(Window.unboundedPreceding, -1)


def _silence_band(silent_hours: Column) -> Column:
    return sum((silent_hours >= threshold).cast("int") for threshold in SILENCE_BANDS)
