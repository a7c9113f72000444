"""Per-batch quality metrics: row counts after cleaning, reconciliation of rejected rows, and freshness."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    call_function,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    datediff,
    greatest,
    lit,
    struct,
    when,
    xxhash64,
)

from towerlake.operators import cleaning
from towerlake.operators.verdicts import RowValidation
from towerlake.schemas import BATCH_COLUMN, KNOWN_REGIONS, READING_KEY
from towerlake.settings import DEFAULT_SETTINGS, Settings

METRICS = ("initial_count", "final_count", "removed_count", "signal_out_of_range_count")


def fill_missing_batches(metrics_df: DataFrame, batches_df: DataFrame) -> DataFrame:
    """Return the metrics for each batch in ``batches_df``, with a row of nulls for batches that have none."""
    return (
        batches_df.select(BATCH_COLUMN)
        .distinct()
        .join(metrics_df, BATCH_COLUMN, "left")
    )


def out_of_range_signal_count(settings: Settings = DEFAULT_SETTINGS) -> Column:
    """Return an aggregate expression that counts typed rows with an out-of-range or null signal."""
    return count_if(~cleaning.has_valid_signal(settings)).alias(
        "signal_out_of_range_count"
    )


def row_counts(
    bronze_df: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute the `METRICS` for each batch. ``removed_count`` includes both invalid and duplicate rows."""
    valid_key = (when(cleaning.is_valid(settings), col("tower_id")), col("timestamp"))
    counts_df = (
        cleaning.typed(bronze_df)
        .groupBy(BATCH_COLUMN)
        .agg(
            count("*").alias("initial_count"),
            count_distinct(*valid_key).alias("final_count"),
            out_of_range_signal_count(settings),
        )
    )
    return counts_df.withColumn(
        "removed_count", col("initial_count") - col("final_count")
    ).select(BATCH_COLUMN, *METRICS)


def compute_quality_scores(counts_df: DataFrame) -> DataFrame:
    """Compute the percentage of rows retained, from `row_counts` or stored reports.

    The score is rounded to one decimal place and is null for an empty batch.
    """
    initial_count = col("initial_count")
    final_count = col("final_count")
    # Use integer arithmetic to guarantee half-up rounding.
    score_tenths = when(
        initial_count > 0,
        call_function("div", final_count * 2000 + initial_count, initial_count * 2),
    )
    return counts_df.select(
        BATCH_COLUMN, initial_count, final_count, (score_tenths / 10).alias("score")
    )


def unpivot_metrics(counts_df: DataFrame) -> DataFrame:
    """Unpivot `row_counts` output or stored reports to one row per batch and metric."""
    return counts_df.unpivot(BATCH_COLUMN, list(METRICS), "metric", "value")


def compute_metric_trend(metrics_df: DataFrame) -> DataFrame:
    """Compute the change in each `unpivot_metrics` value since the previous batch, regardless of date gaps."""
    metric_window = Window.partitionBy("metric").orderBy(BATCH_COLUMN)
    delta = col("value") - F.lag("value").over(metric_window)
    return metrics_df.select(
        BATCH_COLUMN,
        "metric",
        "value",
        F.lag(BATCH_COLUMN).over(metric_window).alias("previous_date"),
        delta.alias("delta"),
    )


def count_duplicates(
    bronze_df: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Count the duplicates among each batch's valid rows, and the duplicate keys with conflicting values."""
    is_valid = cleaning.is_valid(settings)
    copies = col("copies")
    # Group invalid rows under one null key with a count of zero, so all-invalid batches appear without a second scan.
    key_columns = (when(is_valid, col(name)).alias(name) for name in READING_KEY)
    # Compare regions by 64-bit hash, because aggregating a string column would make Spark sort all rows.
    value_columns = (xxhash64("region"), col("signal_strength"), col("data_volume_mb"))
    min_values, max_values = (
        struct(*map(agg_func, value_columns)) for agg_func in (F.min, F.max)
    )
    return (
        cleaning.typed(bronze_df)
        .groupBy(BATCH_COLUMN, *key_columns)
        .agg(
            count_if(is_valid).alias("copies"),
            (min_values != max_values).alias("conflicting"),
        )
        .groupBy(BATCH_COLUMN)
        .agg(
            F.sum(greatest(copies - 1, lit(0))).alias("duplicate_count"),
            count_if(copies > 1).alias("repeated_keys"),
            count_if((copies > 1) & col("conflicting")).alias("conflicting_keys"),
            F.max(copies).alias("max_copies"),
        )
    )


def reconcile_batches(
    bronze_df: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Reconcile each batch's row counts and volumes by outcome: invalid, duplicate, undated in silver, or in gold."""

    def sum_volume_if(condition: Column) -> Column:
        return F.sum(when(condition, col("data_volume_mb")).otherwise(0.0))

    is_accepted = col("reason").isNull()
    is_duplicate = col("reason") == "duplicate"
    is_undated = is_accepted & col("event_time").isNull()
    is_in_gold = is_accepted & col("event_time").isNotNull()
    return (
        RowValidation(bronze_df, settings)
        .rows()
        .groupBy(BATCH_COLUMN)
        .agg(
            count("*").alias("bronze_rows"),
            count_if(~is_duplicate).alias("invalid_rows"),
            count_if(is_duplicate).alias("duplicate_rows"),
            count_if(is_accepted).alias("silver_rows"),
            count_if(is_undated).alias("undated_rows"),
            count_if(is_in_gold).alias("gold_records"),
            sum_volume_if(is_duplicate).alias("duplicate_mb"),
            sum_volume_if(is_undated).alias("undated_mb"),
            sum_volume_if(is_in_gold).alias("gold_mb"),
        )
    )


def lag_days() -> Column:
    """Return an aggregate expression for the age in days of a batch's latest typed reading, ignoring future dates."""
    return F.min(when(_is_not_future_dated(), datediff(BATCH_COLUMN, "date")))


def is_stale(lag: Column, settings: Settings = DEFAULT_SETTINGS) -> Column:
    """True if `lag_days` exceeds ``max_lag_days`` or the batch has no plausible event time."""
    return coalesce(lag > settings.max_lag_days, lit(True))


def check_freshness(
    bronze_df: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compare each batch's latest reading with its processing date.

    Future-dated readings are counted separately, so clock skew cannot make a batch look fresh.
    """
    freshness_df = (
        cleaning.typed(bronze_df.select(BATCH_COLUMN, "timestamp"))
        .groupBy(BATCH_COLUMN)
        .agg(
            F.max(when(_is_not_future_dated(), col("event_time"))).alias(
                "latest_event_time"
            ),
            lag_days().alias("lag_days"),
            count_if(~_is_not_future_dated()).alias("future_rows"),
        )
    )
    return freshness_df.withColumn("is_stale", is_stale(col("lag_days"), settings))


def check_region_coverage(hourly_df: DataFrame, batches_df: DataFrame) -> DataFrame:
    """Count hourly gold rows and distinct regions, and list missing known regions, for each batch in ``batches_df``."""
    region = col("region")
    missing_regions = array(
        *(when(count_if(region == name) == 0, name) for name in sorted(KNOWN_REGIONS))
    )
    return (
        fill_missing_batches(hourly_df, batches_df)
        .groupBy(BATCH_COLUMN)
        .agg(
            count("hour").alias("hourly_rows"),
            count_distinct(region).alias("regions"),
            array_compact(missing_regions).alias("absent_regions"),
        )
    )


def _is_not_future_dated() -> Column:
    return col("date") <= col(BATCH_COLUMN)
