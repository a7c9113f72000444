"""Silver-to-gold aggregations: hourly and daily traffic and signal metrics per region.

Aggregates are computed per batch, so late-arriving readings never change another day's output.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count

from towerlake.operators.cleaning import with_event_date
from towerlake.schemas import BATCH_COLUMN

MB_PER_GB = 1024

# Columns that dashboards read from each table.
HOURLY_COLUMNS = (
    BATCH_COLUMN,
    "date",
    "hour",
    "region",
    "total_data_volume_mb",
    "avg_signal_strength",
    "record_count",
)
DAILY_COLUMNS = (
    BATCH_COLUMN,
    "date",
    "region",
    "daily_data_volume_mb",
    "daily_avg_signal_strength",
    "daily_records",
    "min_signal",
    "max_signal",
    "data_volume_gb",
)


def filter_dated_rows(silver_df: DataFrame) -> DataFrame:
    """Keep rows with an event time and add their UTC ``date`` and ``hour``. Only these rows are included in gold."""
    return with_event_date(silver_df.filter(col("event_time").isNotNull()))


def hourly_measures() -> list[Column]:
    """Return the hourly aggregate expressions. Min and max signal are included for `daily_measures`."""
    return [
        F.sum("data_volume_mb").alias("total_data_volume_mb"),
        avg("signal_strength").alias("avg_signal_strength"),
        count("*").alias("record_count"),
        F.min("signal_strength").alias("min_signal"),
        F.max("signal_strength").alias("max_signal"),
    ]


def daily_measures() -> list[Column]:
    """Return the expressions that roll `hourly_measures` up to a day. The mean is weighted by record count."""
    return [
        F.sum("total_data_volume_mb").alias("daily_data_volume_mb"),
        weighted_mean("avg_signal_strength", "record_count").alias(
            "daily_avg_signal_strength"
        ),
        F.sum("record_count").alias("daily_records"),
        F.min("min_signal").alias("min_signal"),
        F.max("max_signal").alias("max_signal"),
    ]


def weighted_mean(mean_column: str, count_column: str) -> Column:
    """Combine partial means, weighting each by its row count."""
    return F.sum(col(mean_column) * col(count_column)) / F.sum(count_column)


def aggregate_hourly(silver_df: DataFrame) -> DataFrame:
    """Aggregate readings by batch, UTC event date, hour and region."""
    return (
        filter_dated_rows(silver_df)
        .groupBy(BATCH_COLUMN, "date", "hour", "region")
        .agg(*hourly_measures())
    )


def aggregate_daily(hourly_df: DataFrame) -> DataFrame:
    """Roll up `aggregate_hourly` output by batch, UTC event date and region without rescanning silver."""
    daily_df = hourly_df.groupBy(BATCH_COLUMN, "date", "region").agg(*daily_measures())
    return daily_df.withColumn(
        "data_volume_gb", col("daily_data_volume_mb") / MB_PER_GB
    )
