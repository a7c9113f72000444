"""Build a trie of conversation prefixes to measure the savings from prefix caching or tree-structured batching.

Each distinct prefix of d turns is a node at depth d, and its members are the conversations that start with it.
Nodes are keyed by a 128-bit hash of their turns, so the text is dropped after the first stage. Subtree totals are
computed by `time_forward`.

No task has to collect a whole conversation or all of a node's members. For N turns, the *span* is the cube root of N.
A *hot* node, one with more than span members, gets its own shard, and the others form shards of at most span levels.
A shard therefore has at most N^(2/3) nodes, and at most roughly that many shards have child shards.

Turns are ordered by ``turn`` (nulls first), then by role and text. Null roles and texts are treated as empty, duplicate
rows count as separate turns, and texts are never truncated. Rows with a null ``conv_id`` are dropped, and other
columns are ignored. If there are no conversations, the result is empty and has no root.
"""

import hashlib
import math
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    bit_xor,
    bool_and,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count,
    first,
    floor,
    length,
    lit,
    monotonically_increasing_id,
    sha2,
    sort_array,
    struct,
    substring,
    unhex,
    when,
    xxhash64,
)

from towerlake.llm.offsets import with_exclusive_prefix_sum
from towerlake.llm.time_forward import level_order_key, compute_subtree_totals
from towerlake.operators.joins import SkewSafeLookup, broadcast_if_small
from towerlake.sources.scratch import materialize, materialized

MIN_SPAN = 16
_HALVES = ("upper", "lower")
_IDS_PER_PIECE = 4096


@materialized
def prefix_trie(
    turns: DataFrame, conversations: DataFrame | None = None, span: int | None = None
) -> DataFrame:
    """Build the prefix trie and return one row per node.

    Args:
        turns: DataFrame with ``conv_id``, ``turn``, ``role`` and ``text`` columns.
        conversations: Additional ``conv_id`` values. Conversations with no turns end at the root.
        span: Overrides the cube-root default. Affects partitioning only, not the result.

    Returns:
        ``conv_id`` (the minimum member ID) and ``depth``, which together identify the node; ``parent_conv_id`` (null
        for the root); the counts ``n_convs`` and ``n_children``; ``n_leaves`` and ``saved_tokens``, summed over the
        node and its descendants, where each node saves ``n_convs - 1`` times the length of its last text in code
        points; and ``ends_sha256``, the hash of the sorted, comma-separated IDs of conversations ending at the node.
    """
    steps_df = _build_path_steps(turns, conversations)
    span = span or max(MIN_SPAN, math.ceil(math.cbrt(steps_df.count())))
    paths_df = materialize(_paths(steps_df, span))
    totals_df = compute_subtree_totals(
        _build_nodes(paths_df, span), ["n_leaves", "saved_tokens"]
    )
    empty_digest = hashlib.sha256().hexdigest()
    return totals_df.join(_compute_end_digests(paths_df), "node", "left").select(
        *(
            "conv_id",
            "depth",
            "parent_conv_id",
            "n_convs",
            "n_children",
            "n_leaves",
            "saved_tokens",
        ),
        coalesce("ends_sha256", lit(empty_digest)).alias("ends_sha256"),
    )


def _build_path_steps(turns: DataFrame, conversations: DataFrame | None) -> DataFrame:
    """Return each turn's ``depth``, ``digest`` and ``length``, plus a root step at depth 0 for each conversation."""
    role, text = (coalesce(name, lit("")).alias(name) for name in ("role", "text"))
    turn_key = struct(col("conv_id").cast("long").alias("conv_id"), "turn").alias(
        "place"
    )
    valid_df = turns.filter(col("conv_id").isNotNull()).select(turn_key, role, text)
    # Only turns with duplicate keys need their text as a sort tiebreaker.
    duplicate_keys_df = broadcast_if_small(
        materialize(valid_df.groupBy("place").count().filter("count > 1"))
    )
    hashed_df = valid_df.join(duplicate_keys_df, "place", "left").select(
        "place.*",
        when(col("count").isNotNull(), struct("role", "text")).alias("tie"),
        monotonically_increasing_id().alias("row"),
        unhex(sha2(concat_ws(":", length("role"), "role", "text"), 256)).alias(
            "digest"
        ),
        length("text").alias("length"),
    )
    hashed_df = materialize(hashed_df)
    order_by = [col("turn"), col("tie"), col("row")]
    indexed_df = with_exclusive_prefix_sum(
        hashed_df, col("conv_id"), order_by, lit(1), "before"
    )

    ids_df = hashed_df.select("conv_id")
    if conversations is not None:
        ids_df = ids_df.union(
            conversations.select(col("conv_id").cast("long")).dropna()
        )
    root_steps_df = ids_df.distinct().withColumns(
        {"depth": lit(0), "digest": lit(b""), "length": lit(0)}
    )
    steps_df = indexed_df.select(
        "conv_id", (col("before") + 1).alias("depth"), "digest", "length"
    )
    return materialize(steps_df.unionByName(root_steps_df))


def _paths(steps_df: DataFrame, span: int) -> DataFrame:
    """Return each step's ``node`` and ``parent`` keys, depth ``band`` and ``is_end`` flag.

    A node's hash is the XOR of its (depth, turn) hashes, so bands can be aggregated independently and then combined.
    """
    depth = col("depth")
    hashes = {
        half: xxhash64(depth, substring("digest", 1 + 16 * i, 16))
        for i, half in enumerate(_HALVES)
    }
    hashed_df = steps_df.withColumns({**hashes, "band": floor(depth / span)}).drop(
        "digest"
    )
    bands_df = hashed_df.groupBy("conv_id", "band").agg(
        F.max(depth).alias("depth"), *(bit_xor(half).alias(half) for half in _HALVES)
    )
    prefix_hashes = (
        bit_xor(half)
        .over(_cumulative_window(["conv_id"], "band"))
        .bitwiseXOR(col(half))
        for half in _HALVES
    )
    bands_df = bands_df.select(
        "conv_id",
        "band",
        F.max(depth).over(Window.partitionBy("conv_id")).alias("n_turns"),
        struct(*map(Column.alias, prefix_hashes, _HALVES)).alias("earlier"),
    )
    band_window = _cumulative_window(["conv_id", "band"], "depth")
    node_hashes = [
        bit_xor(half).over(band_window).bitwiseXOR(col("earlier")[half])
        for half in _HALVES
    ]
    parent_hashes = [
        node_hash.bitwiseXOR(col(half))
        for node_hash, half in zip(node_hashes, _HALVES, strict=True)
    ]
    return hashed_df.join(bands_df, ["conv_id", "band"]).select(
        *("conv_id", "band", "depth", "length"),
        level_order_key(depth, *node_hashes).alias("node"),
        when(depth > 0, level_order_key(depth - 1, *parent_hashes)).alias("parent"),
        (depth == col("n_turns")).alias("is_end"),
    )


def _build_nodes(paths_df: DataFrame, span: int) -> DataFrame:
    """Return each node with its contribution to the totals, its shard, and its parent's shard and minimum member ID."""
    member_aggs = [F.min("conv_id").alias("conv_id"), count("*").alias("n_convs")]
    hot_nodes_df = materialize(
        paths_df.groupBy("node").agg(*member_aggs).filter(col("n_convs") > span)
    )
    hot_node_lookup = SkewSafeLookup(
        hot_nodes_df.select("node", lit(True).alias("is_crowded")), ["node"]
    )
    # Member counts never increase along a path, so the first non-hot node is the shard root for the rest of its band.
    shard_root = first(when(col("is_crowded").isNull(), col("node")), ignorenulls=True)
    shard = coalesce(
        shard_root.over(_cumulative_window(["conv_id", "band"], "depth")), "node"
    )
    sharded_df = hot_node_lookup.join(paths_df, "conv_id", "left").withColumn(
        "shard", shard
    )
    nodes_df = sharded_df.groupBy("node", "parent", "shard", "depth", "length").agg(
        *member_aggs, bool_and("is_end").cast("long").alias("n_leaves")
    )
    nodes_df = materialize(
        nodes_df.withColumn("saved_tokens", (col("n_convs") - 1) * col("length")).drop(
            "length"
        )
    )

    # Hot nodes have unbounded fan-out. To avoid skew, their children use a lookup and then join on their own key.
    hot_parent_lookup = SkewSafeLookup(
        hot_nodes_df.select(col("node").alias("parent"), col("conv_id").alias("least")),
        ["parent"],
    )
    parents_df = nodes_df.select(
        col("node").alias("sought"), struct("conv_id", "shard").alias("found")
    )
    has_hot_parent = col("least").isNotNull()
    joined_df = hot_parent_lookup.join(nodes_df, "node", "left")
    joined_df = joined_df.join(
        parents_df,
        when(has_hot_parent, col("node")).otherwise(col("parent")) == col("sought"),
        "left",
    )
    return joined_df.select(
        *nodes_df.columns,
        coalesce("least", "found.conv_id").alias("parent_conv_id"),
        when(has_hot_parent, col("parent"))
        .otherwise(col("found.shard"))
        .alias("parent_shard"),
    )


def _compute_end_digests(paths_df: DataFrame) -> DataFrame:
    """Hash the IDs of the conversations that end at each node.

    IDs are sorted and serialized in chunks across the cluster. Only the hashing within a node is sequential.
    """
    ends_df = paths_df.filter("is_end").select("node", "conv_id")
    sorted_df = ends_df.repartitionByRange("node", "conv_id").sortWithinPartitions(
        "node", "conv_id"
    )
    chunk_id = monotonically_increasing_id().bitwiseAND(-_IDS_PER_PIECE)
    chunks_df = (
        sorted_df.withColumn("piece", chunk_id)
        .groupBy("node", "piece")
        .agg(
            F.min("conv_id").alias("first"),
            array_join(sort_array(collect_list("conv_id")).cast("array<string>"), ",")
            .cast("binary")
            .alias("ids"),
        )
    )
    sorted_chunks_df = (
        chunks_df.repartition("node")
        .sortWithinPartitions("node", "first")
        .select("node", "ids")
    )
    return sorted_chunks_df.mapInArrow(
        _hash_id_chunks, "node binary, ends_sha256 string"
    )


def _hash_id_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def to_record_batch(digests: dict) -> pa.RecordBatch:
        hex_digests = pa.array(
            [digest.hexdigest() for digest in digests.values()], pa.string()
        )
        return pa.record_batch(
            {"node": pa.array(list(digests), pa.binary()), "ends_sha256": hex_digests}
        )

    digests = {}
    for batch in batches:
        for node, ids in zip(
            batch["node"].to_pylist(), batch["ids"].to_pylist(), strict=True
        ):
            if node in digests:
                digests[node].update(b"," + ids)
            else:
                digests[node] = hashlib.sha256(ids)
        # Carry over the last node, since it may continue in the next batch.
        pending = dict([digests.popitem()] if digests else [])
        yield to_record_batch(digests)
        digests = pending
    yield to_record_batch(digests)


def _cumulative_window(keys: list[str], order_by: str) -> WindowSpec:
    return (
        Window.partitionBy(*keys)
        .orderBy(order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
