"""Hourly traffic forecasts based on each tower's daily and weekly seasonality."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    least,
    lit,
    map_from_entries,
    percentile,
    sequence,
    struct,
    try_divide,
    try_element_at,
    when,
)

from towerlake.functions import utc
from towerlake.functions.values import is_finite
from towerlake.operators.history import History, Period

# Hourly volume is capped at this multiple of its slot's median, so that a single burst does not inflate the forecast.
BURST_FACTOR = 2.0
# Weight, in observed hours, of the tower's overall daily profile as a prior for each hour and day type.
SHAPE_PRIOR_WEIGHT = 10.0


def forecast_traffic(tower_hours: DataFrame, period: Period) -> DataFrame:
    """Return ``forecast_mb`` for every ``epoch_hour`` in the period and every tower in `History.tower_hours`.

    A *slot* is an hour of day and a day type (weekday or weekend). Its forecast blends the slot's observed mean with
    the tower's overall daily profile, scaled to the day type. Unobserved slots fall back to the other day type.
    """
    epoch_hour = col("epoch_hour")
    slot = _seasonal_slot(col("hour"), col("weekend"))
    profiles = (
        _forecast_slots(tower_hours)
        .groupBy("tower_id")
        .agg(
            map_from_entries(collect_list(struct(slot, "expected"))).alias("slots"),
            avg("expected").alias("typical"),
        )
    )
    forecast_hours = profiles.withColumn(
        "epoch_hour",
        explode(
            sequence(lit(period.first_hour), lit(period.end_hour - 1)).cast(
                "array<bigint>"
            )
        ),
    )
    is_weekend = utc.is_weekend(utc.epoch_hour_to_date(epoch_hour))
    candidates = [
        try_element_at("slots", _seasonal_slot(utc.hour_of_day(epoch_hour), day_type))
        for day_type in (is_weekend, ~is_weekend)
    ]
    return forecast_hours.select(
        "tower_id",
        epoch_hour,
        coalesce(*candidates, "typical", lit(0.0)).alias("forecast_mb"),
    )


def backtest(history: History, days: int = 7) -> DataFrame:
    """Forecast the period's last ``days`` days from earlier data and join the actuals (null if not reported)."""
    holdout = history.period.last(days)
    tower_hours = history.tower_hours()
    is_holdout = col("date") >= holdout.first_day
    actuals = tower_hours.filter(is_holdout).select(
        "tower_id", "epoch_hour", col("data_volume_mb").alias("actual_mb")
    )
    return (
        forecast_traffic(tower_hours.filter(~is_holdout), holdout)
        .join(actuals, ["tower_id", "epoch_hour"], "left")
        .select(
            "tower_id",
            utc.hour_start(col("epoch_hour")).alias("hour_start"),
            "forecast_mb",
            "actual_mb",
        )
    )


def _seasonal_slot(hour: Column, is_weekend: Column) -> Column:
    return hour + is_weekend.cast("int") * utc.HOURS_PER_DAY


def _forecast_slots(tower_hours: DataFrame) -> DataFrame:
    volume = col("volume")
    num_observed = col("seen")
    total = col("total")
    hourly_mean = col("shape")
    slot_keys = ("tower_id", "hour", "weekend")
    hourly_volumes = tower_hours.select(
        "tower_id",
        utc.hour_of_day(col("epoch_hour")).alias("hour"),
        utc.is_weekend(col("date")).alias("weekend"),
        when(is_finite(col("data_volume_mb")), col("data_volume_mb")).alias("volume"),
    ).repartition("tower_id")
    volume_cap = (
        percentile(volume, 0.5).over(Window.partitionBy(*slot_keys)) * BURST_FACTOR
    )
    slot_stats = (
        hourly_volumes.withColumn(
            "volume", when(volume.isNotNull(), least(volume, volume_cap))
        )
        .groupBy(*slot_keys)
        .agg(count(volume).alias("seen"), F.sum(volume).alias("total"))
    )
    hour_window = Window.partitionBy("tower_id", "hour")
    day_type_window = Window.partitionBy("tower_id", "weekend")
    day_type_scale = try_divide(
        F.sum(total).over(day_type_window),
        F.sum(hourly_mean * num_observed).over(day_type_window),
    )
    prior_mean = hourly_mean * coalesce(day_type_scale, lit(1.0))
    with_hourly_mean = slot_stats.withColumn(
        "shape",
        try_divide(
            F.sum(total).over(hour_window), F.sum(num_observed).over(hour_window)
        ),
    )
    return with_hourly_mean.withColumn(
        "expected",
        (total + prior_mean * SHAPE_PRIOR_WEIGHT) / (num_observed + SHAPE_PRIOR_WEIGHT),
    )
