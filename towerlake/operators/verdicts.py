"""Row-level validation that accepts each bronze row for silver or assigns it a reject reason."""

import math
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    desc,
    pmod,
    when,
    xxhash64,
)

from towerlake import tasks
from towerlake.operators import cleaning, joins
from towerlake.schemas import BATCH_COLUMN, BATCH_KEY, NUMERIC_COLUMNS, REQUIRED_COLUMNS
from towerlake.settings import DEFAULT_SETTINGS, Settings
from towerlake.sources.scratch import materialize_and_count, create_small_df

# Number of hot keys to broadcast when there are too many duplicate keys to broadcast them all. Any other key
# accounts for less than 1 / FLOODS of all rows.
FLOODS = 10_000


class RowValidation:
    """Validates bronze rows and flags duplicates.

    One aggregation over a few columns finds the keys with multiple valid rows. If these keys are few enough to
    broadcast, rows are validated without a shuffle. Otherwise rows are shuffled by key, except for hot keys, which
    stay distributed across partitions. After that shuffle, each partition holds a bounded part of one batch.

    Attributes:
        size: Upper bound on the bronze row count. Computed with a count if the caller does not provide it.
        needs_shuffle: Whether computing `rows` requires a shuffle.
    """

    def __init__(
        self,
        bronze: DataFrame,
        settings: Settings = DEFAULT_SETTINGS,
        size: int | None = None,
    ) -> None:
        self.bronze = bronze
        self.settings = settings
        self.size = bronze.count() if size is None else size
        numeric_df = tasks.with_small_shuffle_partitions(
            bronze.select(BATCH_COLUMN, "source_order", *NUMERIC_COLUMNS), self.size
        )
        duplicate_keys_df = (
            cleaning.valid_rows(numeric_df, settings)
            .groupBy(*BATCH_KEY)
            .agg(count("*").alias("copies"), F.min("source_order").alias("first_order"))
            .filter(col("copies") > 1)
        )
        self._repeats, duplicate_key_count = materialize_and_count(duplicate_keys_df)
        self.needs_shuffle = duplicate_key_count > joins.BROADCAST_ROWS

    def rows(self, gather_batches: bool = False) -> DataFrame:
        """Return the typed rows with three validation columns added.

        ``reason`` is one of `cleaning.REJECT_REASONS`, or null for a silver row. ``kept_source_order`` identifies the
        row that was kept in place of a duplicate, and ``raw`` holds a rejected row's original text.

        Args:
            gather_batches: Cluster rows so each partition holds few batches. Rows are shuffled as text, which also
                distributes the parsing.
        """
        source_order = col("source_order")
        reason = col("reason")
        first_order = col("first_order")
        broadcast_keys_df = (
            self._repeats.orderBy(desc("copies")).limit(FLOODS)
            if self.needs_shuffle
            else self._repeats
        )
        bronze_df = (
            self.bronze.hint("rebalance", BATCH_COLUMN)
            if gather_batches and not self.needs_shuffle
            else self.bronze
        )
        typed_df = cleaning.typed(bronze_df, keep_raw=True).withColumn(
            "reason", cleaning.invalid_reason(self.settings)
        )
        flagged_df = typed_df.join(
            broadcast(broadcast_keys_df.drop("copies")), list(BATCH_KEY), "left"
        )
        if self.needs_shuffle:
            # Invalid rows and hot-key rows need no comparison with other rows, so each forms its own group.
            group_keys = (
                *BATCH_KEY,
                when(reason.isNotNull() | first_order.isNotNull(), source_order),
            )
            flagged_df = self._in_buckets(flagged_df, xxhash64(*group_keys))
            dedup_window = Window.partitionBy("bucket", *group_keys)
            flagged_df = flagged_df.withColumn(
                "first_order",
                coalesce(first_order, F.min(source_order).over(dedup_window)),
            )

        kept_source_order = col("kept_source_order")
        return (
            flagged_df.withColumn(
                "kept_source_order",
                when(reason.isNull() & (first_order != source_order), first_order),
            )
            .withColumn(
                "reason",
                when(kept_source_order.isNotNull(), "duplicate").otherwise(reason),
            )
            .withColumn("raw", when(reason.isNotNull(), col("raw")))
            .select(*typed_df.columns, kept_source_order)
        )

    def _in_buckets(self, rows: DataFrame, digest: Column) -> DataFrame:
        """Bucket each batch by ``digest``, one partition per ``bucket``. Hash partitioning would combine some buckets."""
        batch_sizes = dict(self.bronze.groupBy(BATCH_COLUMN).count().collect())
        bucket_counts = [
            math.ceil(size / tasks.TASK_ROWS) for size in batch_sizes.values()
        ]
        bucket_ranges = zip(
            batch_sizes,
            accumulate(bucket_counts, initial=0),
            bucket_counts,
            strict=False,
        )
        buckets_df = create_small_df(
            rows.sparkSession,
            bucket_ranges,
            f"{BATCH_COLUMN} date, first_bucket int, buckets int",
        )
        bucket_id = (col("first_bucket") + pmod(digest, "buckets")).cast("int")
        bucketed_df = rows.join(joins.per_day(buckets_df), BATCH_COLUMN).withColumn(
            "bucket", bucket_id
        )
        return bucketed_df.repartitionById(sum(bucket_counts), "bucket")


def kept_rows(validated_df: DataFrame) -> DataFrame:
    """Return the rows of `RowValidation.rows` that are accepted for silver."""
    return validated_df.filter(col("reason").isNull()).drop(
        "reason", "kept_source_order", "raw"
    )


def select_rejected_rows(validated_df: DataFrame) -> DataFrame:
    """Return the rejected rows of `RowValidation.rows`, with their raw values and reject reason."""
    raw_columns = {name: col(f"raw.{name}") for name in REQUIRED_COLUMNS}
    return (
        validated_df.filter(col("reason").isNotNull())
        .withColumns(raw_columns)
        .drop("raw", "event_time", "date", "hour")
    )
