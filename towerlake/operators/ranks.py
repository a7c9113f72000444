"""Exact ranks and quantiles for groups of any size.

Spark's ``percentile`` holds all of a group's values in one task's memory. This module computes value counts first,
then range-partitions high-cardinality groups and ranks each range separately.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    floor,
    spark_partition_id,
    struct,
    when,
)

from towerlake.sources.scratch import materialize, materialize_and_count

# Maximum number of distinct values per group to sort in a single task.
TASK_VALUES = 2_000_000


def value_counts(rows: DataFrame, keys: Sequence[str], column: str) -> DataFrame:
    """Return one row per group and non-null ``value``, with its frequency in ``copies``."""
    non_null_df = rows.filter(col(column).isNotNull())
    return non_null_df.groupBy(*keys, col(column).alias("value")).agg(
        count("*").alias("copies")
    )


def rank_values(counts_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add ``below`` (rows in the group with a smaller value) and ``total`` (group size) to `value_counts` output."""
    counts_df, row_count = materialize_and_count(counts_df)
    if (
        row_count <= TASK_VALUES
        or counts_df.groupBy(*keys).count().filter(col("count") > TASK_VALUES).isEmpty()
    ):
        return counts_df.withColumns(
            {
                "below": _preceding_row_count(keys, "value"),
                "total": _total_row_count(keys, "value"),
            }
        )

    # Range bounds are sampled, so materialize the result to give both branches of the plan the same partitions.
    ranges_df = counts_df.repartitionByRange(
        math.ceil(row_count / TASK_VALUES), *keys, "value"
    )
    ranges_df = materialize(
        ranges_df.withColumn("part", struct(*keys, spark_partition_id().alias("range")))
    )
    offsets_df = (
        ranges_df.groupBy(*keys, "part")
        .agg(F.sum("copies").alias("copies"))
        .select(
            "part",
            _preceding_row_count(keys, "part").alias("offset"),
            _total_row_count(keys, "part").alias("total"),
        )
    )
    rows_below = col("offset") + _preceding_row_count(["part"], "value")
    return ranges_df.join(offsets_df, "part").select(
        *counts_df.columns, rows_below.alias("below"), "total"
    )


def quantile(probability: float) -> Column:
    """Aggregate a `rank_values` group to the linearly interpolated value at position ``probability * (total - 1)``."""
    position = (col("total") - 1) * probability
    low, high = (
        F.max(when(col("below") <= round_fn(position), col("value")))
        for round_fn in (floor, ceil)
    )
    return when(low == high, low).otherwise(
        low + F.max(position - floor(position)) * (high - low)
    )


def _preceding_row_count(keys: Sequence[str], order_by: str) -> Column:
    running_window = (
        Window.partitionBy(*keys)
        .orderBy(order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return F.sum("copies").over(running_window) - col("copies")


def _total_row_count(keys: Sequence[str], order_by: str) -> Column:
    """Return the group's row count. Uses the same ordering as `_preceding_row_count` so both run in one pass."""
    full_window = (
        Window.partitionBy(*keys)
        .orderBy(order_by)
        .rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    return F.sum("copies").over(full_window)
