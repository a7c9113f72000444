"""Run per-region joins in tiles to bound task size regardless of region size."""

from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    array_union,
    ceil,
    coalesce,
    col,
    greatest,
    inline,
    lit,
    pmod,
    struct,
    transform,
    when,
    xxhash64,
)

from towerlake.operators.joins import broadcast_if_small
from towerlake.sources.scratch import materialize


def join_in_tiles(
    df: DataFrame, max_load: int, join_fn: Callable[[pa.Table], pa.Table], schema: str
) -> DataFrame:
    """Apply a join to tiles that cover each pair of ``home`` and ``partner`` rows in a ``region`` exactly once.

    A region whose load exceeds ``max_load`` is split into tiles, each pairing a hash bucket of home rows with a hash
    bucket of partner rows. Regions missing either side are skipped.

    Args:
        df: Rows with ``region``, both flags, ``load``, a ``node`` unique within its region, and any ``join_fn`` inputs.
        join_fn: Called once per tile. The ``home`` and ``partner`` flags identify the two sides of the join.
    """

    def count_buckets(side: str) -> Column:
        return (
            ceil(F.sum(col("load") * col(side).cast("int")) / max_load)
            .cast("int")
            .alias(f"{side}_shares")
        )

    bucket_counts = df.groupBy("region").agg(
        count_buckets("home"), count_buckets("partner")
    )
    bucket_overrides = broadcast_if_small(
        materialize(bucket_counts.filter("home_shares != 1 OR partner_shares != 1"))
    )
    n_home_buckets = coalesce("home_shares", lit(1))
    n_partner_buckets = coalesce("partner_shares", lit(1))
    home_bucket, partner_bucket = (
        pmod(xxhash64("node"), greatest(count, lit(1))).cast("int")
        for count in (n_home_buckets, n_partner_buckets)
    )

    partner_tiles = _tabulate_array(
        when(col("partner"), n_home_buckets),
        lambda bucket: _tile_struct(bucket, partner_bucket),
    )
    home_tiles = _tabulate_array(
        when(col("home"), n_partner_buckets),
        lambda bucket: _tile_struct(home_bucket, bucket),
    )
    tiled = df.join(bucket_overrides, "region", "left").select(
        "*", inline(array_union(partner_tiles, home_tiles))
    )
    side_flags = {
        "home": col("home") & (col("tile_row") == home_bucket),
        "partner": col("partner") & (col("tile_column") == partner_bucket),
    }
    tiled = tiled.withColumns(side_flags).drop("home_shares", "partner_shares")
    return tiled.groupBy("region", "tile_row", "tile_column").applyInArrow(
        lambda tile: join_fn(tile), schema
    )


def _tabulate_array(length: Column, element_fn: Callable[[Column], Column]) -> Column:
    """Build an array of ``element_fn(i)`` for each index below ``length``. A null length produces an empty array."""
    return transform(
        array_repeat(lit(0), coalesce(length, lit(0))),
        lambda _, index: element_fn(index),
    )


def _tile_struct(row: Column, column: Column) -> Column:
    return struct(row.alias("tile_row"), column.alias("tile_column"))
