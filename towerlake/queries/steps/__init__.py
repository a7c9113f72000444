"""Queries that run each pipeline step in isolation, to trace a value back to the step that produced it."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_distinct

from towerlake.functions import values
from towerlake.operators import bronze, cleaning, gold
from towerlake.plans import stages
from towerlake.quality import files
from towerlake.queries.dataset import Dataset
from towerlake.schemas import (
    BATCH_COLUMN,
    BATCH_KEY,
    NUMERIC_COLUMNS,
    READING_VALUE_COLUMNS,
    REQUIRED_COLUMNS,
)
from towerlake.sources.lake import Lake
from towerlake.sources.scratch import create_small_df
from towerlake.sources.tables import ExternalTable, collect_batch_dates


def source_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the requested dates and the expected source file for each."""
    return files.build_manifest(Dataset(spark, data_dir).run_requests())


def csv_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the rows of each daily file using that file's header."""
    return _read_landing_rows(spark, data_dir).select(
        "source_file", "source_order", *REQUIRED_COLUMNS, "malformed"
    )


def bronze_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows and distinct ingestion timestamps per batch and source file."""
    return (
        _read_landing_rows(spark, data_dir)
        .groupBy(BATCH_COLUMN, "source_file")
        .agg(
            count("*").alias("row_count"),
            count_distinct("ingestion_timestamp").alias("ingestion_times"),
        )
    )


def bronze_write(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the raw rows to bronze and return the row counts reported by the write."""
    return _build_row_counts_df(
        spark,
        stages.ingest_rows(Lake.fresh(spark), _read_raw_readings(spark, data_dir)),
    )


def bronze_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the raw rows to bronze and read the partitions back by batch date."""
    raw_df = _read_raw_readings(spark, data_dir)
    lake = Lake.fresh(spark)
    return lake.bronze.read(stages.ingest_rows(lake, raw_df).row_counts).select(
        raw_df.columns
    )


def coerce_long(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each row's tower ID and timestamp, both raw and parsed as longs."""
    return _select_raw_and_parsed(
        _read_raw_readings(spark, data_dir), values.to_whole, "tower_id", "timestamp"
    )


def coerce_double(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each row's signal strength and data volume, both raw and parsed as doubles."""
    return _select_raw_and_parsed(
        _read_raw_readings(spark, data_dir),
        values.to_double,
        "signal_strength",
        "data_volume_mb",
    )


def normalize_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each row's raw and normalized region."""
    return _select_raw_and_parsed(
        _read_raw_readings(spark, data_dir), values.to_region, "region"
    )


def epoch_to_event_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each row's epoch timestamp and the event time derived from it."""
    return _parse_event_times(spark, data_dir).select(
        "source_order", "timestamp", "event_time"
    )


def event_date_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each row's event time with its UTC date and hour."""
    return _parse_event_times(spark, data_dir).select(
        "source_order", "event_time", "date", "hour"
    )


def typed_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast raw rows, normalize the region and add UTC event time. Invalid values become null; no rows are dropped."""
    return cleaning.typed(
        _read_raw_readings(spark, data_dir).select("source_order", *REQUIRED_COLUMNS)
    )


def filter_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rows where all four numeric columns are non-null."""
    return _filter_by_rule(
        _read_raw_readings(spark, data_dir), cleaning.is_complete(), *NUMERIC_COLUMNS
    )


def filter_non_negative_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rows with a non-negative data volume."""
    return _filter_by_rule(
        _read_raw_readings(spark, data_dir),
        cleaning.has_valid_volume(),
        "data_volume_mb",
    )


def filter_signal_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rows whose signal strength is within the valid range."""
    return _filter_by_rule(
        _read_raw_readings(spark, data_dir),
        cleaning.has_valid_signal(),
        "signal_strength",
    )


def dedup_keep_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate readings within each batch, keeping the first valid row per key."""
    return cleaning.silver_rows(_read_raw_readings(spark, data_dir)).select(
        *BATCH_KEY, *READING_VALUE_COLUMNS, "source_order"
    )


def silver_write(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the resent batches into silver and return the row counts reported by the write, including zeros."""
    resent_table = ExternalTable(Dataset(spark, data_dir).resent_readings())
    return _build_row_counts_df(
        spark,
        stages.build_silver(
            Lake.fresh(spark), resent_table.partitions(), source=resent_table
        ),
    )


def silver_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the historical readings to silver and read the partitions back by batch date."""
    history_df = Dataset(spark, data_dir).reading_history()
    lake = Lake.fresh(spark)
    dates = collect_batch_dates(history_df)
    lake.silver.replace(cleaning.with_event_date(history_df), dates)
    return lake.silver.read(dates).select(history_df.columns)


def gold_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly data volume and average signal strength per region directly from raw rows."""
    return _compute_hourly_totals(spark, data_dir).select(*gold.HOURLY_COLUMNS)


def gold_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily data volume and signal metrics per region directly from raw rows."""
    return gold.aggregate_daily(_compute_hourly_totals(spark, data_dir)).select(
        *gold.DAILY_COLUMNS
    )


def volume_gb(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return historical daily data volumes in megabytes and gigabytes."""
    daily_df = gold.aggregate_daily(
        gold.aggregate_hourly(Dataset(spark, data_dir).reading_history())
    )
    return daily_df.select(
        BATCH_COLUMN, "date", "region", "daily_data_volume_mb", "data_volume_gb"
    )


def gold_hourly_write(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write hourly aggregates of the historical readings and return the stored table."""
    return (
        _build_lake_with_hourly_gold(spark, data_dir)
        .gold_hourly.read()
        .select(*gold.HOURLY_COLUMNS)
    )


def gold_daily_write(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write daily aggregates of the historical readings and return the row counts reported by the write."""
    lake = _build_lake_with_hourly_gold(spark, data_dir)
    return _build_row_counts_df(
        spark, stages.build_gold_daily(lake, lake.gold_hourly.partitions())
    )


def gold_load_timestamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows and distinct load timestamps per batch in the hourly gold table."""
    return (
        _build_lake_with_hourly_gold(spark, data_dir)
        .gold_hourly.read()
        .groupBy(BATCH_COLUMN)
        .agg(
            count("*").alias("row_count"),
            count_distinct("load_timestamp").alias("load_times"),
        )
    )


def _read_raw_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return Dataset(spark, data_dir).raw_readings()


def _read_landing_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    landing = Dataset(spark, data_dir).landing()
    return bronze.parse_bronze_rows(
        landing.lines, bronze.select_delivered_files(landing.files)
    )


def _parse_event_times(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.typed(
        _read_raw_readings(spark, data_dir).select("source_order", "timestamp")
    )


def _compute_hourly_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return gold.aggregate_hourly(
        cleaning.silver_rows(_read_raw_readings(spark, data_dir))
    )


def _build_lake_with_hourly_gold(spark: SparkSession, data_dir: str) -> Lake:
    silver_table = ExternalTable(Dataset(spark, data_dir).reading_history())
    lake = Lake.fresh(spark)
    stages.build_gold_hourly(lake, silver_table.partitions(), source=silver_table)
    return lake


def _select_raw_and_parsed(
    raw_df: DataFrame, parse: Callable[[Column], Column], *column_names: str
) -> DataFrame:
    pairs = (
        (col(name).alias(f"raw_{name}"), parse(col(name)).alias(name))
        for name in column_names
    )
    return raw_df.select("source_order", *(column for pair in pairs for column in pair))


def _filter_by_rule(raw_df: DataFrame, rule: Column, *column_names: str) -> DataFrame:
    return (
        cleaning.typed(raw_df.select("source_order", *column_names))
        .filter(rule)
        .select("source_order", *column_names)
    )


def _build_row_counts_df(spark: SparkSession, result: stages.StageResult) -> DataFrame:
    return create_small_df(
        spark, result.row_counts.items(), f"{BATCH_COLUMN} date, row_count bigint"
    )
