"""The current version of each reading: its first row in the latest batch that contains it."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, max_by, unix_date

from towerlake.functions import utc
from towerlake.schemas import BATCH_COLUMN, READING_KEY, READING_VALUE_COLUMNS
from towerlake.sources.lake import Lake
from towerlake.sources.tables import PartitionedTable

_SCHEMA = """
    tower_id bigint, timestamp bigint, region string, signal_strength double, data_volume_mb double,
    processing_date date, first_processing_date date, day_slot int
"""

# Partition value for readings without an event time.
_UNDATED_SLOT = -1


class CurrentReadings:
    """The latest readings, partitioned by `utc.day_bucket` so that a batch rewrites only the affected partitions."""

    def __init__(self, lake: Lake) -> None:
        self.table = PartitionedTable(
            lake.root / "silver/current_readings", _SCHEMA, partition_by="day_slot"
        )

    def read(self) -> DataFrame:
        """Return each reading's latest values, with its latest and first processing dates."""
        return self.table.read().drop("day_slot")

    def merge(self, silver_df: DataFrame) -> None:
        """Upsert silver readings. Batches can be merged individually or together, in any order, and more than once.

        If an existing and an incoming row have the same processing date, the incoming row takes precedence.
        """
        day_bucket = utc.day_bucket(utc.utc_date(utc.to_event_time(col("timestamp"))))
        updates_df = silver_df.select(
            *READING_KEY,
            *READING_VALUE_COLUMNS,
            BATCH_COLUMN,
            col(BATCH_COLUMN).alias("first_processing_date"),
            coalesce(day_bucket, lit(_UNDATED_SLOT)).alias("day_slot"),
        )
        self.table.merge(updates_df, _merge_latest_readings)


def _merge_latest_readings(stored: DataFrame, merged: DataFrame) -> DataFrame:
    combined_df = stored.withColumn("arrival", lit(0)).unionByName(
        merged.withColumn("arrival", lit(1))
    )
    recency = unix_date(BATCH_COLUMN) * 2 + col("arrival")
    return combined_df.groupBy("day_slot", *READING_KEY).agg(
        *(max_by(name, recency).alias(name) for name in READING_VALUE_COLUMNS),
        F.max(BATCH_COLUMN).alias(BATCH_COLUMN),
        F.min("first_processing_date").alias("first_processing_date"),
    )
