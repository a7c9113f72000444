"""Streaming monitors for operations: batch quality, each tower's latest reading, and volume alerts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitwise_not,
    coalesce,
    col,
    count,
    count_if,
    lit,
    max_by,
    pmod,
    struct,
    when,
    xxhash64,
)

from towerlake import schemas, tasks
from towerlake.operators import cleaning, fences
from towerlake.operators.joins import SkewSafeLookup
from towerlake.quality import batches, columns
from towerlake.schemas import BATCH_COLUMN, NUMERIC_COLUMNS, READING_VALUE_COLUMNS
from towerlake.settings import DEFAULT_SETTINGS, Settings
from towerlake.sources.lake import Lake
from towerlake.sources.scratch import intermediate_tables
from towerlake.streaming.base import AppendJob, UpsertJob

# Number of tower_id hash buckets in the status table. A micro-batch rewrites only the affected buckets.
NUM_STATUS_BUCKETS = 16
_FITTED_MARKER = "_LEARNT"


class QualityMonitorJob(UpsertJob):
    """Maintain running quality metrics and the null-threshold warning for each batch as its rows arrive."""

    name = "quality_monitor"
    input_schema = schemas.RAW_READINGS_SCHEMA
    path = "live/batch_quality"
    output_schema = """
        processing_date date, rows_seen bigint, valid_rows bigint, signal_out_of_range_count bigint,
        negative_volumes bigint, worst_column string, worst_null_pct double, warn boolean
    """
    keys = (BATCH_COLUMN,)
    partition_by = BATCH_COLUMN
    state_partitions = 2

    def _aggregate(self, stream_df: DataFrame) -> DataFrame:
        counts_df = (
            cleaning.typed(stream_df)
            .groupBy(BATCH_COLUMN)
            .agg(
                count("*").alias("rows_seen"),
                *columns.null_counts(),
                count_if(cleaning.is_valid(self.settings)).alias("valid_rows"),
                batches.out_of_range_signal_count(self.settings),
                count_if(col("data_volume_mb") < 0).alias("negative_volumes"),
            )
        )
        max_nulls = columns.max_null_count()
        row_count = col("rows_seen")
        worst_column = coalesce(
            *(when(col(f"{name}_nulls") == max_nulls, name) for name in NUMERIC_COLUMNS)
        )
        return counts_df.withColumns(
            {
                "worst_column": worst_column,
                "worst_null_pct": columns.null_pct(max_nulls, row_count),
                "warn": columns.exceeds_null_threshold(
                    max_nulls, row_count, self.settings
                ),
            }
        ).select(self.table.schema.names)


class TowerStatusJob(UpsertJob):
    """Upsert each tower's latest valid reading. Older late-arriving rows and future-dated rows never overwrite it."""

    name = "tower_status"
    input_schema = schemas.RAW_READINGS_SCHEMA
    path = "live/tower_status"
    output_schema = """
        tower_id bigint, first_seen timestamp, last_seen timestamp, region string, signal_strength double,
        data_volume_mb double, processing_date date, bucket int
    """
    keys = ("tower_id",)
    partition_by = "bucket"

    @property
    def state_partitions(self) -> int:
        """Use at least one state partition per core, since state grows with the number of towers."""
        return max(NUM_STATUS_BUCKETS, self.lake.spark.sparkContext.defaultParallelism)

    def read(self) -> DataFrame:
        return super().read().drop("bucket")

    def _aggregate(self, stream_df: DataFrame) -> DataFrame:
        recency = struct("timestamp", BATCH_COLUMN, bitwise_not("source_order"))
        return (
            cleaning.valid_rows(stream_df, self.settings)
            .filter(col("date") <= col(BATCH_COLUMN))
            .groupBy("tower_id")
            .agg(
                F.min("event_time").alias("first_seen"),
                F.max("event_time").alias("last_seen"),
                max_by(struct(*READING_VALUE_COLUMNS, BATCH_COLUMN), recency).alias(
                    "latest"
                ),
            )
            .select("tower_id", "first_seen", "last_seen", "latest.*")
            .withColumn(
                "bucket",
                pmod(xxhash64("tower_id"), lit(NUM_STATUS_BUCKETS)).cast("int"),
            )
        )


class VolumeAlertsJob(AppendJob):
    """Emit an alert for each valid reading above its tower's upper fence. New towers use the network-wide fence."""

    name = "volume_alerts"
    input_schema = schemas.RAW_READINGS_SCHEMA
    path = "live/volume_alerts"
    output_schema = """
        source_order bigint, tower_id bigint, timestamp bigint, data_volume_mb double, upper_fence double,
        basis string, processing_date date
    """

    def __init__(
        self, lake: Lake, history_df: DataFrame, settings: Settings = DEFAULT_SETTINGS
    ) -> None:
        """Fit the fences on the silver rows in ``history_df`` once per lake, and load the stored fences on restart."""
        super().__init__(lake, settings)
        fences_dir = lake.root / "live/volume_fences"
        upper_fence = col("upper_fence").alias("tower_fence")
        if not fences_dir.holds(_FITTED_MARKER):
            history_df = tasks.with_small_shuffle_partitions(
                history_df, history_df.count()
            )
            with intermediate_tables():
                tower_fences_df = fences.compute_volume_fences(
                    history_df, ["tower_id"], settings
                ).select("tower_id", upper_fence)
                network_fence_df = fences.compute_volume_fences(
                    history_df, [], settings
                ).select(upper_fence)
                tower_fences_df.unionByName(
                    network_fence_df, allowMissingColumns=True
                ).write.parquet(fences_dir.path, mode="overwrite")
            fences_dir.write_text(_FITTED_MARKER, "")
        fences_df = lake.spark.read.parquet(fences_dir.path)
        self.tower_fences = SkewSafeLookup(
            fences_df.filter("tower_id IS NOT NULL"), ["tower_id"]
        )
        self.network_fence = fences_df.filter("tower_id IS NULL").first().tower_fence

    def _rows(self, stream_df: DataFrame) -> DataFrame:
        joined_df = self.tower_fences.join(
            cleaning.valid_rows(stream_df, self.settings),
            spread_by="source_order",
            how="left",
        )
        upper_fence = coalesce("tower_fence", lit(self.network_fence))
        return joined_df.filter(col("data_volume_mb") > upper_fence).select(
            "source_order",
            "tower_id",
            "timestamp",
            "data_volume_mb",
            upper_fence.alias("upper_fence"),
            when(col("tower_fence").isNotNull(), "tower")
            .otherwise("network")
            .alias("basis"),
            BATCH_COLUMN,
        )
