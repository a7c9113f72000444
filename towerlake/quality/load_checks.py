"""Non-blocking checks run on every load. They only warn, and need only the stored quality report and gold data."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, inline, lag, lit, struct

from towerlake.quality import batches, columns
from towerlake.schemas import BATCH_COLUMN, NUMERIC_COLUMNS
from towerlake.settings import DEFAULT_SETTINGS, Settings


def load_checks(
    reports_df: DataFrame,
    gold_daily_df: DataFrame,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Check nulls, types, freshness, duplicates and gold record counts for each batch with a quality report.

    Returns one row per batch and check, with ``metric``, ``value`` and ``warn`` columns.
    """

    def build_null_check(name: str) -> Column:
        null_stats = col("null_rates")[name]
        exceeds_threshold = columns.exceeds_null_threshold(
            null_stats["nulls"], col("initial_count"), settings
        )
        return _check_result(f"null_pct_{name}", null_stats["pct"], exceeds_threshold)

    checks = array(
        *map(build_null_check, NUMERIC_COLUMNS),
        _check_result(
            "bad_type_values", col("bad_type_count"), col("bad_type_count") > 0
        ),
        _check_result(
            "lag_days", col("lag_days"), batches.is_stale(col("lag_days"), settings)
        ),
        _check_result(
            "duplicate_rows", col("duplicate_count"), col("duplicate_count") > 0
        ),
        _check_result("gold_records", coalesce("gold_records", lit(0)), lit(False)),
    )
    gold_counts_df = gold_daily_df.groupBy(BATCH_COLUMN).agg(
        F.sum("daily_records").alias("gold_records")
    )
    return reports_df.join(gold_counts_df, BATCH_COLUMN, "left").select(
        BATCH_COLUMN, inline(checks)
    )


def with_previous_values(checks_df: DataFrame) -> DataFrame:
    """Add each stored check's value from the previous batch, regardless of date gaps."""
    previous_value = lag("value").over(
        Window.partitionBy("metric").orderBy(BATCH_COLUMN)
    )
    return checks_df.select(
        BATCH_COLUMN, "metric", "value", "warn", previous_value.alias("previous_value")
    )


def _check_result(metric: str, value: Column, warn: Column) -> Column:
    warn = coalesce(warn, lit(False))
    return struct(
        lit(metric).alias("metric"),
        value.cast("double").alias("value"),
        warn.alias("warn"),
    )
