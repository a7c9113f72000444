"""Joins between readings and small per-batch or per-tower lookup tables."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    explode,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from towerlake.sources.scratch import materialize

# Maximum row count for broadcasting a narrow table, equivalent to tens of megabytes.
BROADCAST_ROWS = 1_000_000
# Larger tables use a shuffle join, where keys with more than `CROWDED_ROWS` rows are salted into this many buckets.
SALT_BUCKETS = 64
CROWDED_ROWS = 100_000


def per_day(table: DataFrame) -> DataFrame:
    """Broadcast a table that has a fixed number of rows per calendar day, and so does not grow with the readings."""
    return broadcast(table)


def broadcast_if_small(materialized_df: DataFrame) -> DataFrame:
    """Add a broadcast hint to a narrow, materialized table of up to `BROADCAST_ROWS` rows. Joins shuffle larger ones."""
    return (
        broadcast(materialized_df)
        if materialized_df.count() <= BROADCAST_ROWS
        else materialized_df
    )


class SkewSafeLookup:
    """A lookup table with one row per key, for joining to data with arbitrarily skewed join keys.

    The table is materialized and counted once, and broadcast if it is small. Otherwise only the hot keys are salted,
    so the remaining lookup rows are not replicated. For streams all keys are salted, since any may become hot.
    """

    def __init__(self, table: DataFrame, keys: Sequence[str]) -> None:
        self.table = materialize(table)
        self.keys = list(keys)
        self.is_small = self.table.count() <= BROADCAST_ROWS

    def join(self, rows: DataFrame, spread_by: str, how: str = "inner") -> DataFrame:
        """Join the lookup table to ``rows``, which may be a streaming DataFrame.

        Args:
            spread_by: The column of ``rows`` to hash for the salt. It should vary within a join key.
            how: ``inner`` or ``left``.
        """
        if self.is_small:
            return rows.join(broadcast(self.table), self.keys, how)
        if rows.isStreaming:
            lookup_df = self.table
            num_salts = lit(SALT_BUCKETS)
        else:
            key_counts_df = rows.groupBy(*self.keys).agg(count("*").alias("key_rows"))
            hot_keys_df = broadcast_if_small(
                materialize(key_counts_df.filter(col("key_rows") > CROWDED_ROWS))
            )
            rows, lookup_df = (
                df.join(hot_keys_df, self.keys, "left") for df in (rows, self.table)
            )
            num_salts = when(col("key_rows").isNotNull(), SALT_BUCKETS).otherwise(1)
        salted_df = rows.withColumn("salt", pmod(xxhash64(spread_by), num_salts)).drop(
            "key_rows"
        )
        replicated_df = lookup_df.withColumn(
            "salt", explode(sequence(lit(0), num_salts - 1))
        ).drop("key_rows")
        return salted_df.join(replicated_df, [*self.keys, "salt"], how).drop("salt")
