"""Gaps-and-islands helpers for finding runs of consecutive rows."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    lag,
    lead,
    max_by,
    min_by,
    row_number,
    struct,
)

from towerlake import tasks
from towerlake.operators.history import tower_day_window


def running_count(condition: Column, window: WindowSpec) -> Column:
    """Return the running count of matching rows. If the condition marks run starts, this numbers the runs from 1."""
    return count_if(condition).over(
        window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )


def consecutive_hours_group_id(*keys: str) -> Column:
    """Return an ID shared by consecutive hours in a group: ``epoch_hour`` minus row number is constant within a run."""
    return col("epoch_hour") - row_number().over(
        Window.partitionBy(*keys).orderBy("epoch_hour")
    )


def find_equal_value_runs(
    readings_df: DataFrame, columns: Sequence[str], min_readings: int = 1, size: int = 0
) -> DataFrame:
    """Find each tower's maximal runs of consecutive readings with equal values in ``columns``.

    To avoid sorting a tower's whole history in one task, runs are first found within each day. One summary row per
    tower and day is then used to merge runs that span midnight and to number them across days.

    Args:
        readings_df: Rows of `History.readings`.
        min_readings: Minimum run length. Shorter runs are dropped but still consume a run number.
        size: See `History.size`. Towers that report infrequently have as many days and runs as readings.

    Returns:
        ``tower_id``, ``run`` (numbered from 1), the ``columns``, ``readings``, the run's ``first_time`` and
        ``last_time``, and ``next_time``, the start of the tower's next run.
    """
    segments_df = _find_daily_runs(readings_df, columns)
    segment_number = col("piece")
    run_length = col("readings")
    is_candidate = (
        (run_length >= min_readings) | (segment_number == 1) | col("next_time").isNull()
    )
    return (
        segments_df.filter(is_candidate)
        .join(_link_runs_across_days(segments_df, size), ["tower_id", "date"])
        .withColumn("run", col("runs_before") + segment_number)
        .transform(tasks.spread, size, "tower_id", "run")
        .groupBy("tower_id", "run", "value")
        .agg(
            F.sum(run_length).alias("readings"),
            F.min("first_time").alias("first_time"),
            F.max("last_time").alias("last_time"),
            max_by(coalesce("next_time", "next_day_time"), "last_time").alias(
                "next_time"
            ),
        )
        .filter(run_length >= min_readings)
        .select(
            "tower_id",
            "run",
            "value.*",
            "readings",
            "first_time",
            "last_time",
            "next_time",
        )
    )


def _find_daily_runs(readings_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    window = tower_day_window().orderBy("timestamp")
    value = col("value")
    return (
        readings_df.withColumn("value", struct(*columns))
        .withColumn("starts", ~value.eqNullSafe(lag(value).over(window)))
        .withColumn("next_time", lead("event_time").over(window))
        .withColumn("piece", running_count(col("starts"), window))
        .groupBy("tower_id", "date", "piece", "value")
        .agg(
            count("*").alias("readings"),
            F.min("event_time").alias("first_time"),
            F.max("event_time").alias("last_time"),
            max_by("next_time", "timestamp").alias("next_time"),
        )
    )


def _link_runs_across_days(segments_df: DataFrame, size: int) -> DataFrame:
    """Return the segment-to-run number offset and the next reporting day's first event time, per tower and day."""
    window = Window.partitionBy("tower_id").orderBy("date")
    daily_df = segments_df.groupBy("tower_id", "date").agg(
        count("*").alias("pieces"),
        min_by("value", "piece").alias("opening"),
        max_by("value", "piece").alias("closing"),
        F.min("first_time").alias("first_time"),
    )
    continues_run = col("opening").eqNullSafe(lag("closing").over(window))
    partitioned_df = tasks.spread(daily_df, size, "tower_id")
    return partitioned_df.withColumn(
        "new_runs", col("pieces") - continues_run.cast("int")
    ).select(
        "tower_id",
        "date",
        (F.sum("new_runs").over(window) - col("pieces")).alias("runs_before"),
        lead("first_time").over(window).alias("next_day_time"),
    )
