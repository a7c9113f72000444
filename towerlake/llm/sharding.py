"""Build size-balanced shards with histogram sort (Kale and Krishnan, 1993), using only built-in Spark functions.

Rows are range-partitioned by a sort key, without sampling. Each pass counts the exact bytes below a set of candidate
boundaries, or *probes*. If a splitter's nearest probe misses its target, the next pass uses finer probes. These passes
read only keys and sizes; the full rows are shuffled once, at the end. Each shard is split into partitions the same way
so that no task has to hold a whole shard, and exact row counts are used to number the slots across partitions.

The default key is a hash of the text followed by ``doc_id``. The order is therefore pseudorandom but deterministic, and
duplicate texts are adjacent. They are split only if no boundary on either side of them meets the tolerance.

Each input row produces one output row. Null text is treated as empty, and null keys sort first. Rows with the same key,
such as duplicates, get consecutive slots in the same shard. If their size, or that of a single long text, exceeds the
tolerance, the nearest possible boundary is used and a shard may be empty. All columns are preserved, except that
``shard`` and ``slot`` are overwritten. Empty input produces an empty result.
"""

import json
import math
from bisect import bisect_right
from collections import Counter
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    floor,
    from_json,
    get,
    lit,
    lpad,
    octet_length,
    when,
    xxhash64,
)

from towerlake.llm.batches import unique_column_name, text_or_empty
from towerlake.sources.scratch import intermediate_tables, materialize

# Maximum relative deviation of a shard's byte size from the mean.
TOLERANCE = 0.001
# Partitions only distribute the work, so they can tolerate much more skew.
PARTITION_TOLERANCE = 0.5
# Each pass uses this many probes, or MIN_PROBES per unresolved splitter if greater, and collects one row per probe.
PROBES_PER_PASS = 2048
MIN_PROBES = 8

_DIGITS_PER_KEY = 16
_MIN_LONG = -(1 << 63)


class Splitter(NamedTuple):
    """A range boundary just before ``key``, with the exact cumulative ``bytes`` and ``rows`` below it."""

    key: int
    bytes: int
    rows: int


class _KeyRange(NamedTuple):
    """The half-open range between two adjacent probes, from the minimum observed key to one past the maximum."""

    low: Splitter
    high: Splitter


def stored_size_bytes() -> Column:
    """Return a document's size in a shard: the UTF-8 byte length of ``text`` plus one separator."""
    return octet_length(text_or_empty()).cast("long") + 1


def assign_shards(
    docs: DataFrame,
    n_shards: int,
    keys: Sequence[Column] | None = None,
    size: Column | None = None,
    tolerance: float = TOLERANCE,
) -> DataFrame:
    """Assign each row a zero-based ``shard`` and ``slot`` within it. Each partition is a sorted, contiguous range.

    The input is read twice and must be deterministic. The partition count is roughly ``spark.sql.shuffle.partitions``.

    Args:
        keys: Integer sort keys, most significant first.
        size: Positive integer weight of each row. Defaults to `stored_size_bytes`.
    """
    if n_shards < 1 or not 0 <= tolerance < 1:
        raise ValueError("n_shards must be at least 1 and tolerance from 0 to below 1")
    keys = [xxhash64(text_or_empty()), col("doc_id")] if keys is None else list(keys)
    size = stored_size_bytes() if size is None else size.cast("long")
    partitions_per_shard = math.ceil(
        int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")) / n_shards
    )
    n_partitions = n_shards * partitions_per_shard
    width = _DIGITS_PER_KEY * len(keys)
    # A range has two boundaries, so each gets half of the tolerance.
    tolerances = [
        (
            PARTITION_TOLERANCE / n_partitions
            if i % partitions_per_shard
            else tolerance / n_shards
        )
        / 2
        for i in range(1, n_partitions)
    ]
    with intermediate_tables():
        weights = materialize(
            docs.select(_encode_sort_key(keys).alias("key"), size.alias("size"))
        )
        splitters = find_splitters(weights, width, tolerances)

    row_offsets = [0, *(splitter.rows for splitter in splitters)]
    slot_offsets = [
        offset - row_offsets[i - i % partitions_per_shard]
        for i, offset in enumerate(row_offsets)
    ]
    key_col = unique_column_name(docs, "key")
    partition_col = unique_column_name(docs, "part")
    bucketed = _with_range_index(
        docs.withColumn(key_col, _encode_sort_key(keys)),
        key_col,
        [splitter.key for splitter in splitters],
        width,
        partition_col,
    )
    row_number = F.row_number().over(Window.partitionBy(partition_col).orderBy(key_col))
    shard_cols = {
        "shard": floor(col(partition_col) / partitions_per_shard).cast("int"),
        "slot": get(_array_literal(slot_offsets, "bigint"), col(partition_col))
        + row_number
        - 1,
    }
    return (
        bucketed.repartitionById(n_partitions, partition_col)
        .withColumns(shard_cols)
        .drop(key_col, partition_col)
    )


def write_shards(sharded_docs: DataFrame, folder: str) -> None:
    """Write the output of `assign_shards` as Parquet, partitioned by shard. File names sort in slot order."""
    sharded_docs.sortWithinPartitions("shard", "slot").write.parquet(
        folder, partitionBy="shard"
    )


def find_splitters(
    weights: DataFrame, width: int, tolerances: Sequence[float]
) -> list[Splitter]:
    """Return the sorted boundaries that split the rows into ``len(tolerances) + 1`` ranges of similar byte size.

    Args:
        weights: Materialized table with each row's ``key`` (``width`` hexadecimal digits) and ``size``.
        tolerances: Allowed deviation of each boundary from its target, as a fraction of the total bytes.
    """
    initial_ranges = _compute_key_histogram(weights, width, [])
    if not initial_ranges:
        return [Splitter(0, 0, 0)] * len(tolerances)
    total_bytes = initial_ranges[0].high.bytes
    targets = [
        total_bytes * (index + 1) // (len(tolerances) + 1)
        for index in range(len(tolerances))
    ]
    resolved, unresolved = {}, dict.fromkeys(range(len(tolerances)), initial_ranges[0])
    while True:
        for index, (low, high) in list(unresolved.items()):
            nearest = (
                low
                if targets[index] - low.bytes <= high.bytes - targets[index]
                else high
            )
            if (
                abs(nearest.bytes - targets[index]) <= tolerances[index] * total_bytes
                or high.key - low.key == 1
            ):
                resolved[index] = nearest
                del unresolved[index]
        if not unresolved:
            return sorted(resolved.values())
        refined_ranges = _refine_key_ranges(
            weights, width, Counter(unresolved.values())
        )
        byte_offsets = [key_range.low.bytes for key_range in refined_ranges]
        unresolved = {
            index: refined_ranges[bisect_right(byte_offsets, targets[index]) - 1]
            for index in unresolved
        }


def _refine_key_ranges(
    weights: DataFrame, width: int, unresolved_counts: Counter[_KeyRange]
) -> list[_KeyRange]:
    """Subdivide each key range in one pass, with evenly spaced probes in proportion to its unresolved splitters."""
    probes_per_splitter = max(MIN_PROBES, PROBES_PER_PASS // unresolved_counts.total())
    probes = set()
    for (low, high), n_splitters in unresolved_counts.items():
        steps = probes_per_splitter * n_splitters
        probes.update(
            low.key + (high.key - low.key) * step // steps for step in range(steps + 1)
        )
    return _compute_key_histogram(weights, width, sorted(probes))


def _compute_key_histogram(
    weights: DataFrame, width: int, probes: list[int]
) -> list[_KeyRange]:
    """Bucket the keys using the probes as boundaries and return the non-empty ranges."""
    buckets = _with_range_index(weights, "key", probes, width, "cell").groupBy("cell")
    bucket_stats = buckets.agg(
        F.min("key"), F.max("key"), F.sum("size"), count("*")
    ).collect()
    key_ranges, cumulative = [], Splitter(0, 0, 0)
    for _, min_key, max_key, size, n_rows in sorted(bucket_stats):
        low = cumulative._replace(key=int(min_key, 16))
        cumulative = Splitter(int(max_key, 16) + 1, low.bytes + size, low.rows + n_rows)
        key_ranges.append(_KeyRange(low, cumulative))
    return key_ranges


def _with_range_index(
    df: DataFrame, key_col: str, boundaries: Sequence[int], width: int, output_col: str
) -> DataFrame:
    """Add the number of sorted boundaries at or below the key, using binary search with one projection per step."""
    hex_boundaries = [
        f"{boundary:0{width}X}" for boundary in boundaries if boundary < 16**width
    ]
    boundary_array = _array_literal(hex_boundaries, "string")
    index = col(output_col)
    df = df.withColumn(output_col, lit(0))
    for power in reversed(range(len(hex_boundaries).bit_length())):
        step = 1 << power
        df = df.withColumn(
            output_col,
            index
            + when(
                get(boundary_array, index + (step - 1)) <= col(key_col), step
            ).otherwise(0),
        )
    return df


def _encode_sort_key(keys: Sequence[Column]) -> Column:
    """Encode signed integer keys as a single order-preserving hexadecimal string."""
    unsigned = (
        coalesce(key.cast("long").bitwiseXOR(_MIN_LONG), lit(0)) for key in keys
    )
    return concat(*(lpad(F.hex(number), _DIGITS_PER_KEY, "0") for number in unsigned))


def _array_literal(values: list, element_type: str) -> Column:
    return from_json(lit(json.dumps(values)), f"array<{element_type}>")
