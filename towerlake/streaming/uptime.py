"""Sessionize each tower's readings so that gaps between sessions indicate outages."""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    explode,
    lag,
    size,
    timestamp_seconds,
    unix_seconds,
)

from towerlake import schemas
from towerlake.functions import utc
from towerlake.operators.runs import running_count
from towerlake.sources.lake import Lake
from towerlake.sources.tables import PartitionedTable
from towerlake.streaming.base import MergeOnReadJob

_DAILY_SESSIONS_SCHEMA = """
    tower_id bigint, date date, first bigint, last bigint, readings bigint, seconds array<bigint>, day_slot int
"""


class TowerUptimeJob(MergeOnReadJob):
    """Store uptime sessions split at midnight, each with its reading timestamps in epoch seconds.

    A micro-batch writes only its own timestamps, and their number is bounded per tower and day. Keeping them
    deduplicates redelivered readings and lets an arbitrarily late reading merge two sessions. `read` merges
    sessions across midnight and reads the timestamp arrays only for days with pending changes.
    """

    name = "tower_uptime"
    input_schema = schemas.CLEAN_READINGS_SCHEMA
    change_schema = "tower_id bigint, date date, second bigint, day_slot int"

    def __init__(self, lake: Lake, max_gap_seconds: int = 5400) -> None:
        """A session ends when a tower has no readings for longer than ``max_gap_seconds``."""
        super().__init__(lake)
        self.max_silence_seconds = max_gap_seconds
        self.table = PartitionedTable(
            lake.root / "live/tower_uptime", _DAILY_SESSIONS_SCHEMA, "day_slot"
        )

    def read(self) -> DataFrame:
        window = Window.partitionBy("tower_id").orderBy("first")
        return (
            self._number_spells(self.current(), col("first"), col("last"), window)
            .groupBy("tower_id", "spell")
            .agg(
                timestamp_seconds(F.min("first")).alias("spell_start"),
                timestamp_seconds(F.max("last")).alias("spell_end"),
                F.sum("readings").alias("readings"),
            )
            .drop("spell")
        )

    def _changes(self, df: DataFrame) -> DataFrame:
        event_time = col("event_time")
        event_date = utc.utc_date(event_time)
        return df.filter(event_time.isNotNull()).select(
            "tower_id",
            event_date.alias("date"),
            unix_seconds(event_time).alias("second"),
            utc.day_bucket(event_date),
        )

    def _combine(self, stored_df: DataFrame, changes_df: DataFrame) -> DataFrame:
        second = col("second")
        exploded_df = stored_df.select(
            "tower_id", "date", explode("seconds").alias("second"), "day_slot"
        )
        window = Window.partitionBy("tower_id", "date").orderBy(second)
        return (
            self._number_spells(
                exploded_df.unionByName(changes_df), second, second, window
            )
            .groupBy("tower_id", "date", "day_slot", "spell")
            .agg(
                F.min(second).alias("first"),
                F.max(second).alias("last"),
                collect_set(second).alias("seconds"),
            )
            .withColumn("readings", size("seconds").cast("bigint"))
        )

    def _number_spells(
        self, df: DataFrame, start: Column, end: Column, window: WindowSpec
    ) -> DataFrame:
        gap_seconds = start - lag(end).over(window)
        df = df.withColumn("after_silence", gap_seconds > self.max_silence_seconds)
        return df.withColumn("spell", running_count(col("after_silence"), window))
