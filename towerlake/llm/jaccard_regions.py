"""Blocking for the Jaccard join: partition documents into initial regions with no matches across regions.

Unrelated texts are all at a distance close to 1 from any pivot, so pivots cannot separate them and the whole corpus
would be replicated to every region. Two prefix filters therefore run first. Both are exact and only prune non-matches:

- Matching documents can differ in only a few shingles. If too many of a document's lowest hashes are absent from the
  lowest hashes of all other documents, it has no match.
- Matching sets share one of their rarest shingles. Sets not connected through such shingles go to different regions.
"""

from collections.abc import Iterator
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, explode, row_number

from towerlake.llm.batches import (
    sizes_to_offsets,
    split_batches,
    to_list_array,
    concat_ranges,
    tokenize_words,
)
from towerlake.llm.graph import components
from towerlake.llm.shingles import build_shingle_sets
from towerlake.sources.scratch import materialize, materialized


@materialized
def loners(texts: DataFrame, width: int, threshold: Fraction) -> DataFrame:
    """Return ``doc_id`` and ``n_shingles`` for documents guaranteed to have no match, excluding duplicate ids."""
    probes = texts.filter("doc_id IS NOT NULL").mapInArrow(
        partial(_build_prefix_probes, width=width, threshold=threshold),
        "doc_id long, n_shingles int, spare int, probes array<long>",
    )
    doc_aggs = [F.min(name).alias(name) for name in ("doc_id", "n_shingles", "spare")]
    by_probe = probes.withColumn("probe", explode("probes")).groupBy("probe")
    probe_counts = by_probe.agg(count("*").alias("holders"), *doc_aggs)
    unshared_counts = (
        probe_counts.filter("holders = 1")
        .groupBy("doc_id", "n_shingles", "spare")
        .count()
    )
    duplicate_ids = texts.groupBy("doc_id").count().filter("count > 1").select("doc_id")
    singletons = unshared_counts.filter(col("count") > col("spare")).join(
        duplicate_ids, "doc_id", "left_anti"
    )
    return singletons.select("doc_id", col("n_shingles").cast("long"))


def _build_prefix_probes(
    batches: Iterator[pa.RecordBatch], width: int, threshold: Fraction
) -> Iterator[pa.RecordBatch]:
    """Yield each set's prefix (its lowest hashes) and how many of them can be unshared without ruling out a match.

    If up to m of a set's shingles may be missing from a match, their e lowest shared hashes are among the set's lowest
    m + e. The smallest possible match has the smallest e, so at least that many hashes appear in both prefixes.
    """

    def min_overlap(sizes: np.ndarray) -> np.ndarray:
        return -(-sizes * threshold.numerator // threshold.denominator)

    def min_prefix_overlap(sizes: np.ndarray) -> np.ndarray:
        return np.minimum(sizes, sizes // 5 + 1)

    for chunk in split_batches(batches):
        shingles, offsets = build_shingle_sets(tokenize_words(chunk["text"]), width)
        sizes = np.diff(offsets)
        prefix_sizes = np.minimum(
            sizes, sizes - min_overlap(sizes) + min_prefix_overlap(sizes)
        )
        yield pa.record_batch(
            {
                "doc_id": chunk["doc_id"],
                "n_shingles": sizes.astype(np.int32),
                "spare": (prefix_sizes - min_prefix_overlap(min_overlap(sizes))).astype(
                    np.int32
                ),
                "probes": to_list_array(
                    shingles[concat_ranges(offsets[:-1], prefix_sizes)],
                    sizes_to_offsets(prefix_sizes),
                ),
            }
        )


@materialized
def first_regions(sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Assign a ``region`` to each ``node`` in ``sets`` (``node``, ``n_shingles``, ``shingles``) that may match."""
    postings = sets.select("node", "n_shingles", explode("shingles").alias("shingle"))
    # Materialize the aggregates so that Spark can split joins that are skewed by very common shingles.
    shared_shingles = materialize(
        postings.groupBy("shingle")
        .agg(count("*").alias("holders"))
        .filter("holders > 1")
    )
    # Unshared shingles are the rarest, so a shared one is in the prefix if at least min_overlap - 1 rank as more common.
    frequency_rank = row_number().over(
        Window.partitionBy("node").orderBy(desc("holders"), desc("shingle"))
    )
    ranked = postings.join(shared_shingles, "shingle").withColumn(
        "place", frequency_rank
    )
    in_prefix = (
        col("place").cast("long") * threshold.denominator
        >= col("n_shingles") * threshold.numerator
    )
    prefix_shingles = materialize(ranked.filter(in_prefix).select("node", "shingle"))
    anchors = materialize(
        prefix_shingles.groupBy("shingle").agg(F.min("node").alias("anchor"))
    )
    edges = prefix_shingles.join(anchors, "shingle").select(
        col("node").alias("a"), col("anchor").alias("b")
    )
    return components(edges).withColumnRenamed("component", "region")
