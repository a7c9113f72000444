"""Exact n-gram Jaccard similarity join using metric-space partitioning of shingle sets.

Jaccard distance (1 - similarity) satisfies the triangle inequality. Pivots partition a region into Voronoi regions, and
a set's home region is that of its nearest pivot. Any set within the radius r of a home set is at most 2r farther from
that region's pivot than from its own, so sets within this margin are replicated into the region. Each new region is
then processed independently and recursively: by Spark while it is too large for one task, then within a task. Once a
region is small, or partitioning no longer shrinks it, a final pivot prunes the pairs: two sets match if their distances
to it sum to at most r, cannot match if the distances differ by more than r, and are compared directly otherwise.
`towerlake.llm.jaccard_regions` computes the initial regions, and `towerlake.llm.jaccard_cores` resolves most of a
near-duplicate cluster in linear time.

Text is tokenized on ASCII whitespace, with A-Z lowercased, and shingles are compared by 64-bit hash. Identical sets are
deduplicated before the join. A text with too few words becomes a single shingle. Null texts and texts without words
match nothing. Neither do rows with a null id, whose ``component_id`` is null. Rows with the same id keep their own sets
but share a component. Texts are never truncated, other columns are ignored, and empty input produces an empty result.
"""

from collections.abc import Callable, Iterator
from fractions import Fraction
from functools import partial, reduce
from itertools import count, pairwise, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    array_min,
    array_position,
    coalesce,
    col,
    collect_list,
    concat_ws,
    first,
    greatest,
    lit,
    monotonically_increasing_id,
    posexplode,
    size,
    transform,
    when,
)
from xxhash import xxh3_128_digest

from towerlake.llm.batches import (
    sizes_to_offsets,
    split_batches,
    get_list_offsets,
    to_list_array,
    concat_ranges,
    sum_segments,
    select_texts,
    tokenize_words,
)
from towerlake.llm.graph import EDGE_SUMMARY_SCHEMA, EdgeAccumulator, resolve_components
from towerlake.llm.jaccard_cores import (
    NUM_PIVOTS,
    TOLERANCE,
    sample_pivots,
    resolve_cores,
)
from towerlake.llm.jaccard_regions import first_regions, loners
from towerlake.llm.shingles import build_shingle_sets
from towerlake.llm.tiles import join_in_tiles
from towerlake.operators.joins import broadcast_if_small
from towerlake.sources.scratch import materialize, materialized

# Approximate load limit for each side of a task's join. A region's load is its shingle count plus a per-set overhead.
MAX_TASK_LOAD = 500_000
PER_SET_OVERHEAD = 128
MAX_LEAF_SETS = 16
# A region is split only if that reduces its cost to at most this fraction.
SHRINK_FACTOR = 0.75
# Regions with more home sets than this are searched for a core.
FAMILY_SIZE_THRESHOLD = 100


@materialized
def jaccard_join(
    docs: DataFrame,
    width: int = 5,
    threshold: float = 0.8,
    task_load: int = MAX_TASK_LOAD,
    count_links: bool = True,
) -> DataFrame:
    """Return each document's ``doc_id``, ``n_shingles``, ``component_id`` (smallest connected id) and ``n_links``.

    Args:
        width: Number of words per shingle.
        threshold: Minimum similarity for two documents to match, in (0, 1]. Applied using exact fractions.
        task_load: Number of shingles on each side of a task's join. Does not affect the result.
        count_links: If False, omit ``n_links`` and skip comparing sets that are already known to be connected.
    """
    if not 0 < threshold <= 1:
        raise ValueError("the threshold must be above 0 and at most 1")
    min_similarity = Fraction(threshold).limit_denominator(10_000)
    texts = select_texts(docs)
    singletons = loners(texts, width, min_similarity)
    candidates = texts.join(
        broadcast_if_small(singletons.select("doc_id")), "doc_id", "left_anti"
    )
    shingled_docs = materialize(
        candidates.mapInArrow(
            partial(_build_shingle_sets, width=width),
            "doc_id long, n_shingles long, digest binary, shingles array<long>",
        )
    )
    sets = shingled_docs.filter("digest IS NOT NULL").groupBy("digest", "n_shingles")
    sets = sets.agg(
        F.min("doc_id").alias("first_id"),
        F.count("*").alias("copies"),
        first("shingles").alias("shingles"),
    )
    sets = materialize(sets.withColumn("node", monotonically_increasing_id()))

    rows = sets.join(
        broadcast_if_small(first_regions(sets, min_similarity)), "node"
    ).drop("digest")
    initial_cols = {
        "region": col("region").cast("string"),
        "home": lit(True),
        "load": col("n_shingles") + PER_SET_OVERHEAD,
    }
    rows = _split_large_regions(
        rows.withColumns(initial_cols), float(1 - min_similarity), task_load
    )
    components = resolve_components(
        sets,
        materialize(_join_within_regions(rows, min_similarity, task_load, count_links)),
    )
    joined = (
        shingled_docs.drop("shingles")
        .join(components, "digest", "left")
        .unionByName(singletons, allowMissingColumns=True)
    )
    n_links = [coalesce("n_links", lit(0)).alias("n_links")] if count_links else []
    return joined.select(
        "doc_id",
        "n_shingles",
        coalesce("component", "doc_id").alias("component_id"),
        *n_links,
    )


def drop_near_duplicates(
    docs: DataFrame, width: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Drop documents whose connected component contains a smaller ``doc_id``, leaving all columns unchanged."""
    duplicates = (
        jaccard_join(docs, width, threshold, count_links=False)
        .filter("doc_id != component_id")
        .select("doc_id")
    )
    return docs.join(
        broadcast_if_small(duplicates),
        docs["doc_id"] == duplicates["doc_id"],
        "left_anti",
    )


def _build_shingle_sets(
    batches: Iterator[pa.RecordBatch], width: int
) -> Iterator[pa.RecordBatch]:
    for chunk in split_batches(batches):
        shingles, offsets = build_shingle_sets(tokenize_words(chunk["text"]), width)
        digests = [
            (
                xxh3_128_digest(shingles[start:stop])
                if stop > start and doc_id is not None
                else None
            )
            for doc_id, (start, stop) in zip(
                chunk["doc_id"].to_pylist(), pairwise(offsets), strict=True
            )
        ]
        columns = {
            "n_shingles": np.diff(offsets),
            "digest": pa.array(digests, pa.binary()),
        }
        yield pa.record_batch(
            {
                "doc_id": chunk["doc_id"],
                **columns,
                "shingles": to_list_array(shingles, offsets),
            }
        )


def _split_large_regions(rows: DataFrame, radius: float, task_load: int) -> DataFrame:
    """Repeatedly split regions that exceed ``task_load`` into Voronoi regions while doing so reduces the cost."""
    home_load = coalesce(F.sum(when(col("home"), col("load"))), lit(0))
    total_load = F.sum("load")
    # Estimated total load read by all tiles of a region.
    cost = home_load * greatest(total_load / task_load, lit(1)) + total_load * greatest(
        home_load / task_load, lit(1)
    )
    finalized = []
    for depth in count():
        rows = materialize(rows)
        region_stats = rows.groupBy("region").agg(
            total_load.alias("size"), cost.alias("cost")
        )
        large_regions = materialize(region_stats.filter(col("size") > task_load))
        if large_regions.isEmpty():
            return reduce(DataFrame.unionByName, finalized, rows)
        large_region_rows = rows.join(
            broadcast_if_small(large_regions), "region", "semi"
        )
        assignments = materialize(_voronoi_partition(large_region_rows, radius, depth))
        costs = assignments.groupBy("region", "pivot").agg(cost.alias("own"))
        costs = costs.groupBy("region").agg(F.sum("own").alias("split"))
        to_split = materialize(
            large_regions.join(costs, "region").filter(
                col("split") <= SHRINK_FACTOR * col("cost")
            )
        )
        if to_split.isEmpty():
            return reduce(DataFrame.unionByName, finalized, rows)
        to_split = broadcast_if_small(to_split)
        finalized.append(rows.join(to_split, "region", "anti"))
        reassigned = (
            rows.join(to_split, "region", "semi")
            .drop("home", "load")
            .join(assignments, ["region", "node"])
        )
        rows = reassigned.withColumn(
            "region", concat_ws("/", "region", "pivot")
        ).select(rows.columns)


def _voronoi_partition(rows: DataFrame, radius: float, depth: int) -> DataFrame:
    """Assign each row to its nearest ``pivot`` and replicate it to pivots at most ``2 * radius`` farther away.

    The ``home`` flag is preserved only for the nearest pivot.
    """
    pivots = materialize(
        sample_pivots(rows, depth)
        .groupBy("region")
        .agg(collect_list("shingles").alias("pivots"))
    )

    def jaccard_distance(pivot: Column) -> Column:
        overlap = size(array_intersect("shingles", pivot))
        return 1 - overlap / (size("shingles") + size(pivot) - overlap)

    with_distances = rows.join(pivots, "region").withColumn(
        "distances", transform("pivots", jaccard_distance)
    )
    exploded = with_distances.select(
        "region", "node", "home", "load", "distances", posexplode("distances")
    )
    min_distance = array_min("distances")
    return exploded.filter(col("col") - min_distance <= 2 * radius + TOLERANCE).select(
        "region",
        "node",
        col("pos").alias("pivot"),
        (
            col("home") & (array_position("distances", min_distance) == col("pos") + 1)
        ).alias("home"),
        "load",
    )


def _join_within_regions(
    rows: DataFrame, threshold: Fraction, task_load: int, count_links: bool
) -> DataFrame:
    """Find all matches within each region and return them as `EdgeAccumulator` summaries."""
    rows = rows.withColumn("partner", lit(True))
    edge_summaries = []
    large_regions = materialize(
        rows.filter("home")
        .groupBy("region")
        .count()
        .filter(col("count") > FAMILY_SIZE_THRESHOLD)
    )
    if not large_regions.isEmpty():
        large_regions = broadcast_if_small(large_regions)
        reassigned, core_summaries = resolve_cores(
            rows.join(large_regions, "region", "semi"),
            float(1 - threshold),
            count_links,
        )
        rows = rows.join(large_regions, "region", "anti").unionByName(reassigned)
        edge_summaries = [core_summaries]
    join_fn = partial(_join_tile, threshold=threshold, count_links=count_links)
    return reduce(
        DataFrame.unionByName,
        edge_summaries,
        join_in_tiles(rows, task_load, join_fn, EDGE_SUMMARY_SCHEMA),
    )


class _ShingleSets:
    """A task's shingle sets, with shingles dictionary-encoded as integers starting at 0."""

    def __init__(self, shingles: pa.ListArray) -> None:
        vocabulary, self._codes = np.unique(
            shingles.flatten().to_numpy(), return_inverse=True
        )
        self._bounds = get_list_offsets(shingles)
        self._marks = np.zeros(len(vocabulary), np.uint8)
        self._sizes = np.diff(self._bounds)

    def overlaps_with(
        self, targets: np.ndarray
    ) -> Callable[[int, slice], tuple[np.ndarray, np.ndarray]]:
        """Return a function that computes intersection and union sizes between a row and a slice of ``targets``."""
        sizes = self._sizes[targets]
        codes = self._codes[concat_ranges(self._bounds[targets], sizes)]
        offsets = sizes_to_offsets(sizes)

        def compute_overlaps(row: int, window: slice) -> tuple[np.ndarray, np.ndarray]:
            row_codes = self._codes[self._bounds[row] : self._bounds[row + 1]]
            start = offsets[window.start]
            self._marks[row_codes] = 1
            hits = self._marks.take(codes[start : offsets[window.stop]])
            overlap = np.add.reduceat(hits, offsets[window] - start, dtype=np.int64)
            self._marks[row_codes] = 0
            return overlap, len(row_codes) + sizes[window] - overlap

        return compute_overlaps

    def distances(self, pivots: np.ndarray, targets: np.ndarray) -> np.ndarray:
        """Return the Jaccard distance matrix, with one row per pivot and one column per target."""
        overlaps = map(
            self.overlaps_with(targets), pivots, repeat(slice(0, len(targets)))
        )
        return np.array([1 - overlap / union for overlap, union in overlaps])

    def distances_from_consensus(
        self, pivots: np.ndarray, targets: np.ndarray
    ) -> np.ndarray:
        """Return each target's Jaccard distance to the set of shingles present in a majority of ``pivots``."""
        codes, counts = np.unique(
            self._codes[concat_ranges(self._bounds[pivots], self._sizes[pivots])],
            return_counts=True,
        )
        consensus = codes[2 * counts > len(pivots)]
        sizes = self._sizes[targets]
        self._marks[consensus] = 1
        overlap = sum_segments(
            self._marks.take(self._codes[concat_ranges(self._bounds[targets], sizes)]),
            sizes_to_offsets(sizes),
        )
        self._marks[consensus] = 0
        return 1 - overlap / (len(consensus) + sizes - overlap)


def _join_tile(
    tile: pa.Table, threshold: Fraction, count_links: bool = True
) -> pa.Table:
    sets = _ShingleSets(tile["shingles"].combine_chunks())
    accumulator = EdgeAccumulator(tile["copies"].to_numpy())
    radius = float(1 - threshold)
    regions = [
        (
            np.flatnonzero(tile["home"].to_numpy()),
            np.flatnonzero(tile["partner"].to_numpy()),
        )
    ]
    while regions:
        home_rows, candidates = regions.pop()
        if not len(home_rows) or not len(candidates):
            continue
        pivots = home_rows[:: max(1, len(home_rows) // NUM_PIVOTS)][:NUM_PIVOTS]
        if len(home_rows) > MAX_LEAF_SETS:
            nearest_pivot, distances = sets.distances(pivots, home_rows).argmin(
                axis=0
            ), sets.distances(pivots, candidates)
            windows = distances - distances.min(axis=0) <= 2 * radius + TOLERANCE
            subregions = [
                (home_rows[nearest_pivot == pivot], candidates[window])
                for pivot, window in enumerate(windows)
            ]
            if sum(
                len(left) * len(right) for left, right in subregions
            ) <= SHRINK_FACTOR * len(home_rows) * len(candidates):
                regions.extend(subregions)
                continue
        distances = sets.distances_from_consensus(
            pivots, np.concatenate([home_rows, candidates])
        )
        windows = _prune_by_pivot(
            accumulator,
            home_rows,
            candidates,
            *np.split(distances, [len(home_rows)]),
            radius,
        )
        _verify_candidates(
            sets, accumulator, home_rows, *windows, threshold, count_links
        )
    return accumulator.report(tile)


def _prune_by_pivot(
    accumulator: EdgeAccumulator,
    home_rows: np.ndarray,
    candidates: np.ndarray,
    home_dists: np.ndarray,
    candidate_dists: np.ndarray,
    radius: float,
) -> tuple[np.ndarray, list[slice]]:
    """Record the matches that the pivot distances guarantee by the triangle inequality.

    Return the candidates sorted by distance and, for each home row, the slice that still needs verification.
    """
    candidates, candidate_dists = candidates[np.argsort(candidate_dists)], np.sort(
        candidate_dists
    )
    n_guaranteed = np.searchsorted(candidate_dists, radius - TOLERANCE - home_dists)
    accumulator.add_leading(home_rows, candidates, n_guaranteed)
    starts, stops = (
        np.searchsorted(candidate_dists, home_dists + sign * (radius + TOLERANCE))
        for sign in (-1, 1)
    )
    return candidates, list(
        map(slice, np.maximum(starts, n_guaranteed), np.maximum(stops, n_guaranteed))
    )


def _verify_candidates(
    sets: _ShingleSets,
    accumulator: EdgeAccumulator,
    home_rows: np.ndarray,
    candidates: np.ndarray,
    windows: list[slice],
    threshold: Fraction,
    count_links: bool,
) -> None:
    compute_overlaps = sets.overlaps_with(candidates)
    for row, window in zip(home_rows, windows, strict=True):
        row_candidates = candidates[window]
        if (
            row_candidates != row
            if count_links
            else accumulator.roots[row_candidates] != accumulator.roots[row]
        ).any():
            overlap, union = compute_overlaps(row, window)
            matches = row_candidates[
                (overlap * threshold.denominator >= union * threshold.numerator)
                & (row_candidates != row)
            ]
            accumulator.add(np.full(len(matches), row), matches)
