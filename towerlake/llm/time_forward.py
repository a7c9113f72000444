"""Compute subtree totals for arbitrarily large forests using time-forward processing (Chiang et al., 1995).

Spark's external sort puts the nodes in reverse level order, so children precede their parents. Each node sends its
totals to its parent through a priority queue, which holds only pending messages and spills when full. This pass runs
within each shard, then once across the roots of the non-leaf shards, and finally within those shards again to include
the totals from their child shards.
"""

import heapq
import pickle
from collections.abc import Iterator, Sequence
from contextlib import closing
from functools import partial
from operator import add
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitwise_not,
    coalesce,
    col,
    concat,
    count,
    lit,
    lpad,
    struct,
    unhex,
)

from towerlake.llm.batches import resolve_filesystem
from towerlake.operators.joins import broadcast_if_small
from towerlake.sources.scratch import materialize, create_workspace

# Maximum number of in-memory messages per queue, at about 300 bytes each.
QUEUE_MESSAGES = 250_000
_MESSAGES_PER_BLOCK = 1024


class SpillingQueue:
    """A priority queue of tuples that spills its heap to a sorted run whenever it reaches capacity.

    Args:
        uri: Folder for spill files. Each file has a unique name and is deleted by the time the queue is closed.
    """

    def __init__(self, uri: str, capacity: int) -> None:
        self._uri, self._capacity = uri, capacity
        self._heap: list[tuple] = []
        self._heads: list[tuple[tuple, int]] = []
        self._runs: list[Iterator[tuple]] = []

    def push(self, message: tuple) -> None:
        """Enqueue a message."""
        heapq.heappush(self._heap, message)
        if len(self._heap) >= self._capacity:
            self._runs.append(self._spill(sorted(self._heap)))
            self._heap.clear()
            self._advance(len(self._runs) - 1)

    def pop_all(self, key: object) -> Iterator[tuple]:
        """Pop and yield all messages whose first element is ``key``. The queue must not contain a smaller key."""
        while self._heap and self._heap[0][0] == key:
            yield heapq.heappop(self._heap)
        while self._heads and self._heads[0][0][0] == key:
            message, run_index = heapq.heappop(self._heads)
            self._advance(run_index)
            yield message

    def close(self) -> None:
        """Delete the spill files that were not fully consumed."""
        for run in self._runs:
            run.close()

    def _advance(self, run_index: int) -> None:
        if (message := next(self._runs[run_index], None)) is not None:
            heapq.heappush(self._heads, (message, run_index))

    def _spill(self, messages: list[tuple]) -> Iterator[tuple]:
        """Write the messages to a spill file on first iteration, then stream them back one block at a time."""
        file_system, folder = resolve_filesystem(self._uri)
        path = f"{folder}/run-{uuid4().hex}"
        block_starts = range(0, len(messages), _MESSAGES_PER_BLOCK)
        with file_system.open_output_stream(path) as file:
            block_sizes = [
                file.write(pickle.dumps(messages[start : start + _MESSAGES_PER_BLOCK]))
                for start in block_starts
            ]
        messages.clear()
        try:
            with file_system.open_input_stream(path) as file:
                for size in block_sizes:
                    yield from pickle.loads(file.read(size))
        finally:
            file_system.delete_file(path)


def level_order_key(depth: Column, *id_cols: Column) -> Column:
    """Build a node key from its depth and its identifying long columns. Keys sort in reverse level order."""
    parts = (bitwise_not(depth.cast("long")), *id_cols)
    return unhex(concat(*(lpad(F.hex(part), 16, "0") for part in parts)))


def compute_subtree_totals(nodes: DataFrame, measures: Sequence[str]) -> DataFrame:
    """Sum each measure over every node's subtree, including the node itself, and add ``n_children``.

    Args:
        nodes: The `level_order_key` of each ``node`` and its ``parent`` (null for a root), the measures as longs, and
            any other columns. A shard is a connected set of nodes; ``shard`` is the key of its root, and
            ``parent_shard`` is the parent's shard. Each shard is streamed through a single task, and one task streams
            a row for every non-leaf shard.
    """
    spill_dir = create_workspace(nodes.sparkSession, "queues")
    run_pass = partial(_run_time_forward_pass, measures=measures, uri=spill_dir.uri())
    sum_exprs = [F.sum(name).alias(name) for name in measures]
    try:
        base_nodes = materialize(nodes.withColumn("n_children", lit(0).cast("long")))
        parent_shards = base_nodes.filter(col("shard") != col("parent_shard")).select(
            col("parent_shard").alias("shard")
        )
        parent_shards = broadcast_if_small(materialize(parent_shards.distinct()))
        local_totals = materialize(run_pass(base_nodes))
        complete_totals = local_totals.join(parent_shards, "shard", "anti")
        partial_totals = local_totals.join(parent_shards, "shard", "semi")

        is_shard_root = col("node") == col("shard")
        leaf_shard_totals = (
            complete_totals.filter(is_shard_root)
            .groupBy(col("parent_shard").alias("node"))
            .agg(*sum_exprs)
        )
        shard_tree = _add_node_values(
            partial_totals.filter(is_shard_root), leaf_shard_totals
        ).select(
            "node",
            "n_children",
            *measures,
            col("parent").alias("recipient"),
            col("parent_shard").alias("parent"),
            lit(0).alias("shard"),
            lit(0).alias("parent_shard"),
        )
        root_totals = run_pass(shard_tree).select(
            col("recipient").alias("parent"), *measures
        )
        root_totals = root_totals.unionByName(
            complete_totals.filter(is_shard_root).select(root_totals.columns)
        )
        child_shard_totals = root_totals.groupBy(col("parent").alias("node")).agg(
            count("*").alias("n_children"), *sum_exprs
        )
        return complete_totals.unionByName(
            materialize(
                run_pass(
                    _add_node_values(
                        base_nodes.join(parent_shards, "shard", "semi"),
                        child_shard_totals,
                    )
                )
            )
        )
    finally:
        spill_dir.remove()


def _add_node_values(nodes: DataFrame, increments: DataFrame) -> DataFrame:
    """Add ``increments`` to the same-named columns of ``nodes``, joining on ``node``. Unmatched nodes are unchanged."""
    value_cols = [name for name in increments.columns if name != "node"]
    joined = nodes.join(
        increments.select("node", struct(*value_cols).alias("_added")), "node", "left"
    )
    updated_cols = {
        name: col(name) + coalesce(col("_added")[name], lit(0)) for name in value_cols
    }
    return joined.withColumns(updated_cols).select(nodes.columns)


def _run_time_forward_pass(
    nodes: DataFrame, measures: Sequence[str], uri: str
) -> DataFrame:
    sorted_nodes = nodes.repartition("shard").sortWithinPartitions("shard", "node")
    propagate = partial(
        _propagate_totals,
        totals=["n_children", *measures],
        uri=uri,
        capacity=QUEUE_MESSAGES,
    )
    return sorted_nodes.mapInArrow(propagate, nodes.schema.toNullable())


def _propagate_totals(
    batches: Iterator[pa.RecordBatch], totals: list[str], uri: str, capacity: int
) -> Iterator[pa.RecordBatch]:
    """Propagate totals to parents within each shard. Messages are keyed by recipient, so they dequeue in node order."""
    with closing(SpillingQueue(uri, capacity)) as queue:
        for batch in batches:
            key_cols = (
                batch[name].to_pylist()
                for name in ("shard", "parent_shard", "node", "parent")
            )
            row_totals = np.column_stack(
                [batch[name].to_numpy() for name in totals]
            ).tolist()
            for row, (shard, parent_shard, node, parent) in enumerate(
                zip(*key_cols, strict=True)
            ):
                for _, *child_totals in queue.pop_all(node):
                    row_totals[row] = list(map(add, row_totals[row], child_totals))
                if parent is not None and shard == parent_shard:
                    queue.push((parent, 1, *row_totals[row][1:]))
            total_cols = dict(
                zip(
                    totals,
                    np.array(row_totals, np.int64).reshape(-1, len(totals)).T,
                    strict=True,
                )
            )
            yield pa.record_batch(
                {name: total_cols.get(name, batch[name]) for name in batch.schema.names}
            )
