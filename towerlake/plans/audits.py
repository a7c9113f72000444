"""Audit reports on a lake's contents and the changes made by a run."""

from collections.abc import Iterable, Mapping, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, lit, when

from towerlake import tasks
from towerlake.plans.daily_load import DailyLoad, LoadResult
from towerlake.quality.batches import fill_missing_batches
from towerlake.schemas import BATCH_COLUMN, BATCH_KEY
from towerlake.sources.lake import Lake
from towerlake.sources.scratch import create_small_df
from towerlake.sources.tables import PartitionedTable


def count_rows_by_layer(lake: Lake) -> DataFrame:
    """Count the rows in each layer and the readings aggregated into each gold table, per bronze batch."""
    row_count = count("*")
    aggs_by_table = {
        lake.bronze: [row_count.alias("bronze_rows")],
        lake.silver: [row_count.alias("silver_rows")],
        lake.gold_hourly: [
            row_count.alias("hourly_rows"),
            F.sum("record_count").alias("hourly_records"),
        ],
        lake.gold_daily: [
            row_count.alias("daily_rows"),
            F.sum("daily_records").alias("daily_records"),
        ],
    }
    return _join_layer_metrics(lake, lake.bronze.partitions(), aggs_by_table).select(
        BATCH_COLUMN,
        "bronze_rows",
        "silver_rows",
        "hourly_rows",
        "daily_rows",
        "hourly_records",
        "daily_records",
    )


def compute_layer_totals(lake: Lake, dates: Iterable[date]) -> DataFrame:
    """Return the bronze and silver row counts and each gold table's data volume per date, defaulting to 0."""
    aggs_by_table = {
        lake.bronze: [count("*").alias("bronze_rows")],
        lake.silver: [count("*").alias("silver_rows")],
        lake.gold_hourly: [F.sum("total_data_volume_mb").alias("hourly_mb")],
        lake.gold_daily: [F.sum("daily_data_volume_mb").alias("daily_mb")],
    }
    return _join_layer_metrics(lake, dates, aggs_by_table)


def summarize_backfill(result: LoadResult, dates: Sequence[date]) -> DataFrame:
    """Return the outcome of each backfill date: ``loaded``, ``kept`` (unchanged), or the failure cause.

    Dates that did not fail also include their silver row count and daily gold volume.
    """
    lake, failures = result.lake, result.failures
    silver_counts = lake.silver.row_counts(day for day in dates if day not in failures)
    outcome_by_date = dict.fromkeys(dates, "kept") | dict.fromkeys(
        result.loaded, "loaded"
    )
    outcome_by_date |= {day: failure.cause for day, failure in failures.items()}
    rows = [(day, outcome_by_date[day], silver_counts.get(day)) for day in dates]

    outcomes_df = create_small_df(
        lake.spark, rows, f"{BATCH_COLUMN} date, outcome string, silver_rows bigint"
    )
    volumes_df = (
        lake.gold_daily.read(silver_counts)
        .groupBy(BATCH_COLUMN)
        .agg(F.sum("daily_data_volume_mb").alias("volume"))
    )
    volume = when(col("silver_rows").isNotNull(), coalesce("volume", lit(0.0)))
    return outcomes_df.join(volumes_df, BATCH_COLUMN, "left").select(
        *outcomes_df.columns, volume.alias("total_data_volume_mb")
    )


def reprocess_and_compare(load: DailyLoad) -> DataFrame:
    """Reprocess the lake with the load's settings and count the added, removed and changed readings per batch.

    A reading counts as changed if its source row differs, which can happen because filtering precedes deduplication.
    """
    lake = load.lake
    before_df = lake.silver.read().select(*BATCH_KEY, col("source_order").alias("old"))
    load.reprocess()
    after_df = lake.silver.read().select(*BATCH_KEY, col("source_order").alias("new"))
    row_count = before_df.count() + after_df.count()
    before_df, after_df = (
        tasks.spread(df, row_count, *BATCH_KEY) for df in (before_df, after_df)
    )
    old_order, new_order = col("old"), col("new")
    changes_df = (
        before_df.join(after_df, list(BATCH_KEY), "full")
        .groupBy(BATCH_COLUMN)
        .agg(
            count(old_order).alias("old_rows"),
            count(new_order).alias("new_rows"),
            count_if(old_order.isNull()).alias("gained_keys"),
            count_if(new_order.isNull()).alias("lost_keys"),
            count_if(old_order != new_order).alias("changed_rows"),
        )
    )
    return fill_missing_batches(changes_df, lake.quality_reports.read()).fillna(0)


def _join_layer_metrics(
    lake: Lake,
    dates: Iterable[date],
    aggs_by_table: Mapping[PartitionedTable, list[Column]],
) -> DataFrame:
    metrics_df = create_small_df(
        lake.spark, [(day,) for day in dates], f"{BATCH_COLUMN} date"
    )
    for table, aggs in aggs_by_table.items():
        metrics_df = metrics_df.join(
            table.read().groupBy(BATCH_COLUMN).agg(*aggs), BATCH_COLUMN, "left"
        )
    return metrics_df.fillna(0)
