"""Distributed prefix sums over groups of any size, and global row indices for sorted data."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    length,
    spark_partition_id,
    struct,
    substring_index,
)

from towerlake.llm.batches import unique_column_name
from towerlake.operators.joins import broadcast_if_small
from towerlake.sources.scratch import materialize


def with_exclusive_prefix_sum(
    df: DataFrame,
    group_key: Column,
    order_by: Sequence[Column],
    value: Column,
    output_col: str,
) -> DataFrame:
    """Add the sum of ``value`` over the preceding rows in each group. Null keys form their own group.

    Rows are range-partitioned and summed per partition, so no task has to hold a whole group. Sampling the partition
    bounds reads ``df`` twice, and the partition assignment is materialized before use to keep it stable.
    """
    partitioned_df = df.withColumn(
        "_group", struct(group_key.alias("key"))
    ).repartitionByRange("_group", *order_by)
    partitioned_df = materialize(
        partitioned_df.withColumns(
            {"_range": spark_partition_id(), "_value": value.cast("long")}
        )
    )
    range_totals_df = partitioned_df.groupBy("_group", "_range").agg(
        F.sum("_value").alias("_value")
    )
    offsets_df = range_totals_df.select(
        "_group",
        "_range",
        _exclusive_prefix_sum(["_group"], [col("_range")]).alias("_start"),
    )
    prefix_sum = col("_start") + _exclusive_prefix_sum(["_group", "_range"], order_by)
    return partitioned_df.join(offsets_df, ["_group", "_range"]).select(
        *df.columns, prefix_sum.alias(output_col)
    )


def with_row_index(df: DataFrame, output_col: str) -> DataFrame:
    """Add a zero-based index to a sorted DataFrame, or the Parquet table it was written to, without shuffling the rows.

    A scan returns files in arbitrary order, but the file names and per-file row indices preserve the sort order.
    """
    is_plain_scan = (
        df.inputFiles() and df._jdf.queryExecution().analyzed().children().isEmpty()
    )
    df = df if is_plain_scan else materialize(df)
    metadata = df.metadataColumn("_metadata")
    file_col = unique_column_name(df, "file")
    offset_col = unique_column_name(df, f"first_{output_col}")
    indexed_df = df.withColumns(
        {file_col: metadata["file_name"], output_col: metadata["row_index"]}
    )
    # Task numbers in file names can exceed five digits, so sort by their length first.
    task_order = [length(substring_index(file_col, "-", 2)), col(file_col)]
    offsets_df = (
        indexed_df.groupBy(file_col)
        .agg(count("*").alias("_value"))
        .select(file_col, _exclusive_prefix_sum([], task_order).alias(offset_col))
    )
    joined_df = indexed_df.join(broadcast_if_small(materialize(offsets_df)), file_col)
    return joined_df.withColumn(output_col, col(offset_col) + col(output_col)).drop(
        file_col, offset_col
    )


def _exclusive_prefix_sum(
    partition_by: Sequence[str], order_by: Sequence[Column]
) -> Column:
    window = (
        Window.partitionBy(*partition_by)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return F.sum("_value").over(window) - col("_value")
