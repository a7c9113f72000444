"""Daily totals by event date, updated incrementally to include late-arriving readings."""

from collections.abc import Iterable
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, when

from towerlake.functions import utc
from towerlake.functions.constants import is_one_of
from towerlake.operators import gold
from towerlake.schemas import BATCH_COLUMN
from towerlake.sources.lake import Lake
from towerlake.sources.scratch import intermediate_tables, materialize
from towerlake.sources.tables import PartitionedTable

_METRICS_SCHEMA = """
    date date, region string, daily_data_volume_mb double, daily_avg_signal_strength double, daily_records bigint,
    min_signal double, max_signal double
"""


class EventDateTotals:
    """Stores per-batch contributions alongside the totals, so a reloaded batch replaces its previous contribution."""

    def __init__(self, lake: Lake) -> None:
        folder = lake.root / "gold/event_date_totals"
        self.shares = PartitionedTable(
            folder / "shares", f"{_METRICS_SCHEMA}, processing_date date"
        )
        self.totals = PartitionedTable(
            folder / "totals",
            f"{_METRICS_SCHEMA}, batches bigint, late_records bigint, day_slot int",
            "day_slot",
        )

    def read(self) -> DataFrame:
        """Return one row per event date and region, aggregated across all merged batches."""
        return self.totals.read().drop("day_slot")

    def merge(self, silver_df: DataFrame, dates: Iterable[date]) -> None:
        """Merge silver batches, rewriting only the `utc.day_bucket` partitions of their old and new event dates.

        Per-batch contributions are written last, so an interrupted merge can be recovered by rerunning it.
        """
        dates = list(dates)
        batch_filter = is_one_of(BATCH_COLUMN, dates)
        with intermediate_tables():
            daily_df = gold.aggregate_daily(
                gold.aggregate_hourly(silver_df.filter(batch_filter))
            )
            updates_df = materialize(daily_df.select(self.shares.schema.names))
            existing_df = self.shares.read()
            buckets_df = (
                existing_df.filter(batch_filter)
                .unionByName(updates_df)
                .select(utc.day_bucket(col("date")))
            )
            affected_buckets = [bucket for (bucket,) in buckets_df.distinct().collect()]
            self.totals.replace(
                _sum_batch_contributions(
                    existing_df.filter(~batch_filter).unionByName(updates_df)
                ),
                affected_buckets,
            )
            self.shares.replace(updates_df, dates)


def _sum_batch_contributions(contributions_df: DataFrame) -> DataFrame:
    late_records = when(
        col(BATCH_COLUMN) > col("date"), col("daily_records")
    ).otherwise(0)
    return contributions_df.groupBy(utc.day_bucket(col("date")), "date", "region").agg(
        F.sum("daily_data_volume_mb").alias("daily_data_volume_mb"),
        gold.weighted_mean("daily_avg_signal_strength", "daily_records").alias(
            "daily_avg_signal_strength"
        ),
        F.sum("daily_records").alias("daily_records"),
        F.min("min_signal").alias("min_signal"),
        F.max("max_signal").alias("max_signal"),
        count("*").alias("batches"),
        F.sum(late_records).alias("late_records"),
    )
