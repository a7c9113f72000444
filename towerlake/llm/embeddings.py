"""Near-duplicate detection for embeddings using a subspace pigeonhole join.

A range join on each low-dimensional block of the rotated vectors finds all close pairs (see `subspaces`). The join is
partitioned into cells by hyperplanes through the centroid, and shuffles only an id and 48 bytes per replica, regardless
of vector dimension. Oversized cells are joined in tiles, and identical vectors are deduplicated before the join.

Tasks emit only the connectivity of their candidate pairs, not the pairs themselves. Each full vector with a candidate
is then shuffled once to its connected component, where the union of all blocks' candidates is verified by cosine
similarity in double precision.

Vectors are compared only if they have the same length and the same non-null label. A vector that is null, empty or all
zeros, or that contains a null or non-finite element, has no matches. Neither does a row with a null id, which is kept
with a null ``component_id``. Rows with the same id share a component. Other columns are dropped, and empty input
produces an empty result.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    avg,
    ceil,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count,
    exists,
    first,
    forall,
    least,
    lit,
    log2,
    md5,
    monotonically_increasing_id,
    posexplode,
    size,
    sort_array,
    sqrt,
    struct,
    to_json,
    try_divide,
    unhex,
    when,
)

from towerlake.llm import subspaces
from towerlake.llm.graph import (
    EDGE_SUMMARY_SCHEMA,
    EdgeAccumulator,
    resolve_components,
    components,
)
from towerlake.llm.tiles import join_in_tiles
from towerlake.operators.joins import broadcast_if_small
from towerlake.sources.scratch import materialize, materialized

# Approximate number of vectors on each side of a join task.
VECTORS_PER_TASK = 8192
_VERIFY_BATCH_PAIRS = 1 << 20
# Matrix multiplication can round either way, so cosines this close to the threshold are recomputed individually.
_TOLERANCE = 1e-9


@materialized
def near_duplicates(
    vectors: DataFrame, threshold: float = 0.93, task_vectors: int = VECTORS_PER_TASK
) -> DataFrame:
    """Return ``vec_id``, ``n_links``, ``component_id`` (the minimum id in the component) and ``kept`` for each vector.

    Args:
        vectors: A DataFrame with ``vec_id``, ``embedding`` and ``label`` columns.
        threshold: The minimum cosine similarity for two vectors to be linked as near-duplicates.
        task_vectors: The number of vectors on each side of a join task. Does not affect the result.
    """
    embedding = col("embedding")
    is_finite = forall(
        embedding, lambda value: coalesce(F.abs(value) < float("inf"), lit(False))
    )
    is_valid = (
        is_finite
        & exists(embedding, lambda value: value != 0)
        & col("label").isNotNull()
    )
    digest = when(
        is_valid & col("vec_id").isNotNull(),
        unhex(md5(to_json(struct("label", embedding)))),
    )
    hashed_vectors = vectors.select(
        col("vec_id").cast("long"), "embedding", "label", digest.alias("digest")
    )
    points = hashed_vectors.filter("digest IS NOT NULL").groupBy("digest")
    points = points.agg(
        F.min("vec_id").alias("first_id"),
        count("*").alias("copies"),
        first(to_json(struct("label", size(embedding).alias("length")))).alias("space"),
        first(embedding).alias("embedding"),
    )
    points = materialize(points.withColumn("node", monotonically_increasing_id()))

    replicas = materialize(replicate_to_regions(points, threshold, task_vectors))
    edges = join_in_tiles(
        replicas,
        task_vectors,
        partial(_connect_candidates, threshold=threshold),
        "a long, b long",
    )
    candidates = points.join(
        broadcast_if_small(components(edges).toDF("node", "region")), "node"
    ).drop("digest", "space")
    candidates = candidates.withColumns(
        {"home": lit(True), "partner": lit(True), "load": lit(1)}
    )
    edge_summaries = join_in_tiles(
        candidates,
        task_vectors,
        partial(_verify_candidates, threshold=threshold),
        EDGE_SUMMARY_SCHEMA,
    )
    digest_components = resolve_components(points, materialize(edge_summaries))
    component = coalesce("component", "vec_id")
    return hashed_vectors.join(digest_components, "digest", "left").select(
        "vec_id",
        coalesce("n_links", lit(0)).alias("n_links"),
        component.alias("component_id"),
        col("vec_id").eqNullSafe(component).alias("kept"),
    )


def replicate_to_regions(
    points: DataFrame, threshold: float, task_vectors: int
) -> DataFrame:
    """Replicate each ``node``'s ``chain`` to every ``region`` (a cell in one block of its ``space``) that needs it.

    Spaces with more vectors are partitioned by more hyperplanes. A space that fits in one task is not partitioned.
    """
    n_planes = (
        least(ceil(log2(count("*") / task_vectors)), lit(subspaces.BLOCK_DIMS))
        .cast("int")
        .alias("planes")
    )
    large_spaces = broadcast_if_small(
        materialize(points.groupBy("space").agg(n_planes).filter("planes > 0"))
    )
    norm = sqrt(
        aggregate("embedding", lit(0.0), lambda acc, value: acc + value * value)
    ).alias("norm")
    exploded = (
        points.join(large_spaces, "space")
        .select("*", norm)
        .select("*", posexplode("embedding"))
    )
    means = (
        exploded.groupBy("space", "planes", "pos")
        .agg(avg(try_divide("col", "norm")).alias("mean"))
        .fillna(0)
    )
    centroid = sort_array(collect_list(struct("pos", "mean")))["mean"].alias("centre")
    with_centroids = points.join(
        materialize(means.groupBy("space", "planes").agg(centroid)), "space", "left"
    )
    replicas = with_centroids.select(
        "node", "space", "planes", "centre", "embedding"
    ).mapInArrow(
        partial(_replicate_batches, threshold=threshold),
        "node long, space string, block long, cell long, home boolean, n_blocks long, chain binary",
    )
    tile_columns = {
        "region": concat_ws("/", "space", "block", "cell"),
        "partner": lit(True),
        "load": lit(1),
    }
    return replicas.withColumns(tile_columns).drop("space", "block", "cell")


def _replicate_batches(
    batches: Iterator[pa.RecordBatch], threshold: float
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        group_keys = np.column_stack(
            [batch["embedding"].value_lengths(), batch["planes"].fill_null(0)]
        )
        for length, n_planes in np.unique(group_keys, axis=0):
            points = batch.filter((group_keys == (length, n_planes)).all(axis=1))
            unit_vectors = _normalize_vectors(points["embedding"])
            blocks = centered_blocks = subspaces.rotate_into_blocks(unit_vectors)
            if n_planes:
                centered_blocks = subspaces.rotate_into_blocks(
                    unit_vectors
                    - points["centre"].flatten().to_numpy().reshape(unit_vectors.shape)
                )
            n_blocks = blocks.shape[1]
            max_sq_distance = subspaces.squared_distance_bound(
                threshold, blocks.shape[1]
            )
            for block in range(n_blocks):
                rows, cells, is_home = subspaces.assign_cells(
                    centered_blocks[:, block, :n_planes], max_sq_distance
                )
                chains = subspaces.build_quantized_chains(blocks, block)[rows]
                buffers = [None, pa.py_buffer(chains.ravel())]
                yield pa.record_batch(
                    {
                        "node": points["node"].take(rows),
                        "space": points["space"].take(rows),
                        "block": np.full(len(rows), block),
                        "cell": cells,
                        "home": is_home,
                        "n_blocks": np.full(len(rows), n_blocks),
                        "chain": pa.Array.from_buffers(
                            pa.binary(chains[0].nbytes), len(rows), buffers
                        ).cast("binary"),
                    }
                )


def _connect_candidates(tile: pa.Table, threshold: float) -> pa.Table:
    """Return at most one edge per row, preserving the connected components of the tile's candidate pairs."""
    chains = np.frombuffer(b"".join(tile["chain"].to_pylist()), "<i2").reshape(
        len(tile), -1
    )
    n_blocks = tile["n_blocks"][0].as_py()
    accumulator = EdgeAccumulator(np.ones(len(tile), np.int64))
    for a, b in subspaces.range_join(
        chains,
        *_home_and_partner_indices(tile),
        subspaces.squared_distance_bound(threshold, n_blocks)
    ):
        is_disconnected = accumulator.roots[a] != accumulator.roots[b]
        a, b = a[is_disconnected], b[is_disconnected]
        is_candidate = subspaces.within_distance_bounds(
            chains, a, b, threshold, n_blocks
        )
        accumulator.join(a[is_candidate], b[is_candidate])
    nodes = tile["node"].to_numpy()
    is_non_root = accumulator.roots != np.arange(len(tile))
    return pa.table(
        {"a": nodes[is_non_root], "b": nodes[accumulator.roots[is_non_root]]}
    )


def _verify_candidates(tile: pa.Table, threshold: float) -> pa.Table:
    unit_vectors, (home_rows, partner_rows) = _normalize_vectors(
        tile["embedding"].combine_chunks()
    ), _home_and_partner_indices(tile)
    accumulator = EdgeAccumulator(tile["copies"].to_numpy())
    partner_vectors = unit_vectors[partner_rows]
    for rows in np.array_split(
        home_rows, len(home_rows) * len(partner_rows) // _VERIFY_BATCH_PAIRS + 1
    ):
        cosines = unit_vectors[rows] @ partner_vectors.T
        for row, column in np.argwhere(np.abs(cosines - threshold) < _TOLERANCE):
            cosines[row, column] = (
                unit_vectors[rows[row]] * partner_vectors[column]
            ).sum()
        row, column = np.nonzero(
            (cosines >= threshold) & (rows[:, None] != partner_rows)
        )
        accumulator.add(rows[row], partner_rows[column])
    return accumulator.report(tile)


def _home_and_partner_indices(tile: pa.Table) -> list[np.ndarray]:
    return [np.flatnonzero(tile[side].to_numpy()) for side in ("home", "partner")]


def _normalize_vectors(embeddings: pa.Array) -> np.ndarray:
    """L2-normalize the embeddings, first scaling by a power of two, which is exact and avoids overflow and underflow."""
    values = (
        embeddings.flatten().to_numpy().astype(np.float64).reshape(len(embeddings), -1)
    )
    values = np.ldexp(values, -np.frexp(np.abs(values).max(axis=1, keepdims=True))[1])
    return values / np.sqrt((values**2).sum(axis=1, keepdims=True))
