"""Connected components, using large-star/small-star across the cluster and array-based union-find within a task."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    when,
)

from towerlake.llm.batches import sizes_to_offsets
from towerlake.sources.scratch import materialize, materialized

EDGE_SUMMARY_SCHEMA = "node long, n_links long, a long, b long"


@materialized
def components(links: DataFrame) -> DataFrame:
    """Label each ``node`` in the edge list (``a``, ``b``) with its ``component``, the smallest reachable node.

    Large-star and small-star steps (Kiveris et al., 2014) alternate until the edges form stars, which takes a
    logarithmic number of iterations. A node's neighbours are only aggregated to their minimum, never collected.
    """
    edges = links.select(greatest("a", "b").alias("high"), least("a", "b").alias("low"))
    edges = materialize(edges.filter("high != low").distinct())
    while not (parents := _find_parents(edges)).filter("degree > 1").isEmpty():
        edges = materialize(_small_star(_large_star(edges, parents)))
    roots = edges.select("low").distinct().select(col("low").alias("high"), "low")
    return edges.unionByName(roots).toDF("node", "component")


def _find_parents(edges: DataFrame) -> DataFrame:
    """Return the minimum neighbour (``least``) and ``degree`` of each node that has a smaller neighbour.

    These degrees are all 1 once the edges form stars. The result is materialized because Spark only splits a skewed
    join when it shuffles both sides itself.
    """
    endpoints = edges.select(explode(array("low", "high")).alias("node"), "low")
    nodes = endpoints.groupBy("node").agg(
        F.min("low").alias("least"), count("*").alias("degree")
    )
    return materialize(nodes.filter(col("least") < col("node")))


def _large_star(edges: DataFrame, parents: DataFrame) -> DataFrame:
    """Reconnect each node's larger neighbours to the minimum of the node and its neighbours."""
    joined = edges.join(parents, col("low") == col("node"), "left")
    return joined.select("high", coalesce("least", "low").alias("low"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Reconnect each node and its smaller neighbours to the smallest of them."""
    joined = edges.join(edges.groupBy("high").agg(F.min("low").alias("least")), "high")
    high = when(col("low") == col("least"), col("high")).otherwise(col("low"))
    return joined.select(high.alias("high"), col("least").alias("low")).distinct()


class EdgeAccumulator:
    """Accumulates edge counts and components for a task's rows, so the full pair list never leaves the task."""

    def __init__(self, copies: np.ndarray) -> None:
        self._copies = copies
        self.links = np.zeros(len(copies), np.int64)
        self.roots = np.arange(len(copies))

    def add(self, rows: np.ndarray, neighbours: np.ndarray) -> None:
        """Add each neighbour's copy count to its row's edge count and merge their components."""
        np.add.at(self.links, rows, self._copies[neighbours])
        self.join(rows, neighbours)

    def add_leading(
        self, rows: np.ndarray, neighbours: np.ndarray, counts: np.ndarray
    ) -> None:
        """Add edges from each row to its first ``counts`` neighbours without enumerating the pairs.

        ``rows`` must be distinct. Self-loops are not counted.
        """
        if counts.any():
            positions = np.full(len(self.roots), len(neighbours))
            positions[neighbours] = np.arange(len(neighbours))
            self.links[rows] += sizes_to_offsets(self._copies[neighbours])[
                counts
            ] - self._copies[rows] * (positions[rows] < counts)
            # Every non-empty prefix includes the first neighbour and the longest covers the rest, so all are connected.
            connected = np.concatenate([rows[counts > 0], neighbours[: counts.max()]])
            self.join(connected, np.full(len(connected), neighbours[0]))

    def join(self, rows: np.ndarray, neighbours: np.ndarray) -> None:
        """Merge the component of each row with that of its neighbour."""
        while (unmerged := self.roots[rows] != self.roots[neighbours]).any():
            rows = rows[unmerged]
            neighbours = neighbours[unmerged]
            endpoint_roots = self.roots[rows], self.roots[neighbours]
            np.minimum.at(
                self.roots, np.maximum(*endpoint_roots), np.minimum(*endpoint_roots)
            )
            while (self.roots != (grandparents := self.roots[self.roots])).any():
                self.roots = grandparents

    def report(self, rows: pa.Table) -> pa.Table:
        """Return one `EDGE_SUMMARY_SCHEMA` row per connected ``node``.

        Each row holds the node's edge count, its ``first_id`` as ``a``, and its component root's ``first_id`` as ``b``.
        """
        connected = np.flatnonzero(
            (self.links > 0) | (self.roots != np.arange(len(self.roots)))
        )
        nodes = rows["node"].to_numpy()[connected]
        ids = rows["first_id"].to_numpy()
        return pa.table(
            {
                "node": nodes,
                "n_links": self.links[connected],
                "a": ids[connected],
                "b": ids[self.roots[connected]],
            }
        )


def resolve_components(nodes: DataFrame, edge_summaries: DataFrame) -> DataFrame:
    """Merge the `EdgeAccumulator` summaries into a ``component`` and ``n_links`` for each ``digest``.

    Args:
        nodes: One ``node`` per ``digest``, with its number of ``copies`` and their smallest id, ``first_id``.
    """
    edge_counts = edge_summaries.groupBy("node").agg(F.sum("n_links").alias("n_links"))
    labels = components(edge_summaries).withColumnRenamed("node", "first_id")
    return (
        nodes.join(edge_counts, "node", "left")
        .join(labels, "first_id", "left")
        .select(
            "digest",
            coalesce("component", "first_id").alias("component"),
            (coalesce("n_links", lit(0)) + col("copies") - 1).alias("n_links"),
        )
    )
