"""Queries that replay a table through a streaming job, including restarts, and return the job's stored output."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, count_distinct, count_if

from towerlake.operators import gold
from towerlake.queries.dataset import Dataset
from towerlake.schemas import BATCH_COLUMN, BATCH_KEY, READING_VALUE_COLUMNS
from towerlake.sources.lake import Lake
from towerlake.sources.landing import Landing
from towerlake.streaming.files import FileLoader
from towerlake.streaming.layers import (
    BronzeIngestJob,
    HourlyTotalsJob,
    SilverCleaningJob,
)
from towerlake.streaming.monitors import (
    QualityMonitorJob,
    TowerStatusJob,
    VolumeAlertsJob,
)
from towerlake.streaming.replay import replay_in_micro_batches
from towerlake.streaming.uptime import TowerUptimeJob


def stream_bronze_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append incoming CSV lines to bronze and return per-batch counts from the stored table."""
    landing = Dataset(spark, data_dir).landing()
    job_factory = partial(BronzeIngestJob, Lake.fresh(spark), landing.files)
    return (
        replay_in_micro_batches(job_factory, landing.lines)
        .groupBy(BATCH_COLUMN, "source_file")
        .agg(
            count("*").alias("bronze_rows"),
            count_if("malformed").alias("malformed_rows"),
            count_distinct("tower_id").alias("tower_texts"),
        )
    )


def stream_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean and deduplicate incoming raw rows and return the silver table.

    The final table matches the daily batch load regardless of arrival order.
    """
    silver_df = replay_in_micro_batches(
        partial(SilverCleaningJob, Lake.fresh(spark)),
        Dataset(spark, data_dir).raw_readings(),
    )
    return silver_df.select(
        *BATCH_KEY, *READING_VALUE_COLUMNS, "event_time", "source_order"
    )


def stream_gold_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain hourly aggregates per region from incoming silver rows, including late-arriving data."""
    return replay_in_micro_batches(
        partial(HourlyTotalsJob, Lake.fresh(spark)),
        Dataset(spark, data_dir).reading_history(),
    )


def stream_dq_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update each batch's data quality metrics as its rows arrive.

    This exposes a faulty export while it is still running.
    """
    return replay_in_micro_batches(
        partial(QualityMonitorJob, Lake.fresh(spark)),
        Dataset(spark, data_dir).raw_readings(),
    )


def stream_tower_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track the latest reading for each tower.

    Late-arriving rows and rows future-dated by clock skew never overwrite it.
    """
    return replay_in_micro_batches(
        partial(TowerStatusJob, Lake.fresh(spark)),
        Dataset(spark, data_dir).raw_readings(),
    )


def stream_tower_uptime(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track each tower's continuous reporting intervals.

    Gaps between a tower's intervals are outages.
    """
    return replay_in_micro_batches(
        partial(TowerUptimeJob, Lake.fresh(spark)),
        Dataset(spark, data_dir).reading_history(),
    )


def stream_volume_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alert on each incoming reading whose data volume exceeds its tower's outlier threshold.

    Thresholds are computed from historical readings; towers without one fall back to the network-wide threshold.
    """
    dataset = Dataset(spark, data_dir)
    job_factory = partial(VolumeAlertsJob, Lake.fresh(spark), dataset.reading_history())
    return replay_in_micro_batches(job_factory, dataset.raw_readings()).drop(
        BATCH_COLUMN
    )
