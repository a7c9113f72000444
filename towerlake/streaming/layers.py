"""Streaming jobs that incrementally update the bronze, silver and hourly gold layers."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.streaming import DataStreamWriter

from towerlake import schemas, tasks
from towerlake.functions import utc
from towerlake.operators import bronze, cleaning, gold
from towerlake.settings import DEFAULT_SETTINGS, Settings
from towerlake.sources.csv_records import LINES_SCHEMA
from towerlake.sources.lake import Lake
from towerlake.streaming.base import AppendJob, StreamJob, UpsertJob


class BronzeIngestJob(AppendJob):
    """Appends CSV lines to a bronze table as they arrive. A file's lines may span multiple micro-batches.

    The table is separate from the daily load's because Spark's file sink must be the only writer to its directory.
    """

    name = "bronze_ingest"
    input_schema = LINES_SCHEMA
    path = "bronze/streamed_metrics"
    output_schema = schemas.BRONZE

    def __init__(self, lake: Lake, files: DataFrame) -> None:
        """``files`` is the listing that provides each file's header. Lines from unlisted files are skipped."""
        super().__init__(lake)
        self.files = files

    def _rows(self, stream_df: DataFrame) -> DataFrame:
        return bronze.parse_bronze_rows(
            stream_df, bronze.select_delivered_files(self.files)
        )


class SilverCleaningJob(StreamJob):
    """Cleans raw rows and writes them to the silver table, producing the same result as the daily load.

    Each micro-batch appends only its own cleaned rows as uncompacted files, so its cost scales with its size. The rows
    are immediately visible to all readers, and replaying a micro-batch after a crash does not change read results.

    Attributes:
        with_gold: Also rebuild both gold tables for each micro-batch's dates, which reads those partitions in full.
        fold_every: The number of micro-batches between compactions.
    """

    name = "silver"
    input_schema = schemas.RAW_READINGS_SCHEMA
    fold_every = 32

    def __init__(
        self, lake: Lake, settings: Settings = DEFAULT_SETTINGS, with_gold: bool = False
    ) -> None:
        super().__init__(lake, settings)
        self.with_gold = with_gold

    def read(self) -> DataFrame:
        return self.lake.silver.read()

    def fold(self) -> None:
        """Compact the silver table. Must not run concurrently with the stream."""
        self.lake.silver.fold()

    def _writer(self, stream_df: DataFrame) -> DataStreamWriter:
        return self._per_increment(stream_df.writeStream, self._store)

    def _store(self, raw_df: DataFrame, batch_id: int) -> None:
        silver = self.lake.silver
        silver.add_columns(bronze.get_extra_column_names(raw_df))
        bronze_df = tasks.with_concurrent_writers(
            tasks.with_small_shuffle_partitions(
                bronze.to_bronze_schema(raw_df), raw_df.count()
            )
        )
        staged_write = silver.stage(
            cleaning.deduplicate_readings(cleaning.valid_rows(bronze_df, self.settings))
        )
        silver.publish(staged_write, waiting=True)
        if (batch_id + 1) % self.fold_every == 0:
            self.fold()
        if self.with_gold:
            self._rebuild_gold(list(staged_write.rows))

    def _rebuild_gold(self, dates: list[date]) -> None:
        """Rebuild gold for the given dates. Bypasses the load log so a partial day is not marked as loaded."""
        lake = self.lake
        audit_columns = {"load_timestamp": utc.write_timestamp()}
        lake.gold_hourly.replace(
            gold.aggregate_hourly(lake.silver.read(dates)).withColumns(audit_columns),
            dates,
        )
        lake.gold_daily.replace(
            gold.aggregate_daily(lake.gold_hourly.read(dates)).withColumns(
                audit_columns
            ),
            dates,
        )


class HourlyTotalsJob(UpsertJob):
    """Aggregates traffic and signal by UTC hour and region across batches. Late data updates its event-time hour."""

    name = "hourly_totals"
    input_schema = schemas.CLEAN_READINGS_SCHEMA
    path = "live/hourly_totals"
    output_schema = """
        hour_start timestamp, region string, total_data_volume_mb double, avg_signal_strength double,
        record_count bigint, day_slot int
    """
    keys = ("hour_start", "region")
    partition_by = "day_slot"
    state_partitions = 8

    def read(self) -> DataFrame:
        return super().read().drop("day_slot")

    def _aggregate(self, stream_df: DataFrame) -> DataFrame:
        hour_start = utc.hour_start(utc.epoch_hour(col("event_time"))).alias(
            "hour_start"
        )
        grouped = gold.filter_dated_rows(stream_df).groupBy(
            utc.day_bucket(col("date")), hour_start, "region"
        )
        return grouped.agg(*gold.hourly_measures()).select(self.table.schema.names)
