"""Queries that run a load and return the data it wrote."""

from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from towerlake.analytics import extras
from towerlake.operators import bronze, cleaning, gold
from towerlake.plans import audits, drills, recovery, restatement, stages
from towerlake.plans.current_readings import CurrentReadings
from towerlake.plans.event_date_totals import EventDateTotals
from towerlake.quality import files
from towerlake.queries.dataset import Dataset
from towerlake.schemas import (
    BATCH_COLUMN,
    BATCH_KEY,
    READING_VALUE_COLUMNS,
    REQUIRED_COLUMNS,
)
from towerlake.settings import DEFAULT_SETTINGS
from towerlake.sources.lake import Lake
from towerlake.sources.landing import Landing
from towerlake.sources.load_log import Stage
from towerlake.sources.tables import ExternalTable, collect_batch_dates


def stage_bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest every delivered daily file as received and return the bronze table.

    No rows are validated or dropped at this stage, so they can be reprocessed with any downstream rule.
    """
    lake = Lake.fresh(spark)
    stages.ingest_files(lake, Dataset(spark, data_dir).landing())
    return lake.bronze.read().select(
        "source_file", BATCH_COLUMN, *REQUIRED_COLUMNS, "malformed"
    )


def stage_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast, validate and deduplicate every raw batch, and return the silver table.

    The rejected rows and a quality report per batch are also written.
    """
    raw = ExternalTable(Dataset(spark, data_dir).raw_readings())
    lake = Lake.fresh(spark)
    stages.build_silver(lake, raw.partitions(), source=raw)
    return lake.silver.read().select(
        *BATCH_KEY,
        *READING_VALUE_COLUMNS,
        "event_time",
        "date",
        "hour",
        "source_order",
        "source_file"
    )


def stage_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the hourly and daily gold tables from the silver history and return the daily table.

    Dashboards read these small aggregate tables instead of the readings.
    """
    silver = ExternalTable(Dataset(spark, data_dir).reading_history())
    lake = Lake.fresh(spark)
    stages.build_gold_hourly(lake, silver.partitions(), source=silver)
    stages.build_gold_daily(lake, silver.partitions())
    return _read_daily_gold(lake)


def atomic_day_replace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite the redelivered days with one injected failure, and return what readers saw in each phase.

    This exercises atomicity: readers see a day's complete old or new delivery, never mixed or missing data.
    """
    dataset = Dataset(spark, data_dir)
    return drills.replace_after_failure(
        Lake.fresh(spark), dataset.raw_readings(), dataset.resent_readings()
    )


def silver_open_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load every usable file into silver and return the values of the extra columns that only some files have.

    Upstream sources add columns without notice, and the load must preserve their values.
    """
    landing = Dataset(spark, data_dir).landing()
    lake = Lake.fresh(spark)
    _load_silver(lake, landing, _get_usable_dates(landing))
    return bronze.explode_extra_columns(lake.silver.read(), *BATCH_KEY)


def extra_column_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the usable files into silver in two chronological halves and return traffic by firmware.

    The silver schema evolves when a file introduces a column, which can then be grouped by like any other.
    """
    landing = Dataset(spark, data_dir).landing()
    lake = Lake.fresh(spark)
    dates = _get_usable_dates(landing)
    for run_dates in (dates[: len(dates) // 2], dates[len(dates) // 2 :]):
        _load_silver(lake, landing, run_dates)
    return extras.breakdown_by_extra_column(lake.silver, "firmware")


def silver_upsert_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seed the current readings table from the history, upsert the new batches and return the table.

    Silver stores a redelivered reading once per batch. This table keeps only its latest version.
    """
    dataset = Dataset(spark, data_dir)
    current_readings = CurrentReadings(Lake.fresh(spark))
    current_readings.merge(dataset.reading_history())
    current_readings.merge(cleaning.silver_rows(dataset.raw_readings()))
    return current_readings.read()


def gold_late_data_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate all but the last seven batches by event date, merge those one at a time and return the totals.

    Gold attributes a late-arriving reading to its batch date. These totals attribute it to its event date.
    """
    silver = ExternalTable(Dataset(spark, data_dir).reading_history())
    lake = Lake.fresh(spark)
    dates = silver.partitions()
    totals = EventDateTotals(lake)
    for batch_dates in (dates[:-7], *([day] for day in dates[-7:])):
        totals.merge(silver.read(batch_dates), batch_dates)
    return totals.read()


def gold_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the published and restated daily traffic per region and return the table.

    The restatement corrects epoch units, cross-batch duplicates and unknown regions together.
    """
    return restatement.write_restatement(
        Lake.fresh(spark), Dataset(spark, data_dir).reading_history()
    )


def _get_usable_dates(landing: Landing) -> list[date]:
    return collect_batch_dates(
        bronze.classify_daily_files(landing.files).filter(col("status") == "usable")
    )


def _load_silver(lake: Lake, landing: Landing, dates: list[date]) -> None:
    if dates:
        stages.ingest_files(lake, landing, dates)
        stages.build_silver(lake, dates)


def _read_daily_gold(lake: Lake) -> DataFrame:
    return lake.gold_daily.read().select(*gold.DAILY_COLUMNS)
