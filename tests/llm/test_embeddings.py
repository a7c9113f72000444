from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from tests.llm.corpus import (
    sort_rows,
    reference_connected_components,
    collect_sorted_rows,
)
from towerlake.llm import embeddings, queries, subspaces

SCHEMA = "vec_id long, embedding array<double>, label int, node string"


def brute_force_components(rows, threshold=0.93):
    valid_rows = [
        (n, np.array(v, float), label)
        for n, v, label, *_ in rows
        if v and label is not None
    ]
    valid_rows = [
        (n, v / np.linalg.norm(v), label)
        for n, v, label in valid_rows
        if np.isfinite(v).all() and v.any()
    ]
    edges = [
        (a, b)
        for (a, x, i), (b, y, j) in combinations(valid_rows, 2)
        if (i, len(x)) == (j, len(y)) and x @ y >= threshold
    ]
    components = reference_connected_components([row[0] for row in rows], edges)
    degrees = Counter(node for edge in edges for node in edge)
    return sort_rows(
        (n, degrees[n], component, n == component)
        for n, component in components.items()
    )


@pytest.mark.parametrize("task_vectors", [8192, 40])
def test_degrees_and_components_match_brute_force(spark, task_vectors):
    rng, vectors = np.random.default_rng(0), []
    for dim, label, noise_scale in [
        (64, 0, 0.27),
        (64, 1, 0.27),
        (20, 0, 0.3),
        (3, 0, 1.0),
    ]:
        centroids = rng.normal(size=(4, dim))
        vectors += [
            ((centroids[n % 4] + noise_scale * rng.normal(size=dim)).tolist(), label)
            for n in range(100)
        ]
    first = vectors[0][0]
    vectors += [(first, 0)] * 30 + [
        ([3 * x for x in first], 0),
        (first, None),
        (first, None),
        (first, 5),
    ]
    vectors += [
        (invalid, 0)
        for invalid in (
            None,
            [],
            [0.0] * 64,
            [None, *first[1:]],
            [np.nan, *first[1:]],
            [np.inf] * 64,
        )
    ] * 2
    rows = [(n, vector, label, "extra") for n, (vector, label) in enumerate(vectors)]
    result_df = embeddings.near_duplicates(
        spark.createDataFrame(rows, SCHEMA), task_vectors=task_vectors
    )
    assert collect_sorted_rows(result_df) == brute_force_components(rows)


@pytest.mark.parametrize("length", [5, 20, 64, 768])
def test_pair_at_threshold_is_candidate_in_at_least_one_block(length):
    rng = np.random.default_rng(length)
    planes = np.linalg.qr(rng.normal(size=(300, length, 2))).Q
    blocks = subspaces.rotate_into_blocks(
        np.vstack([planes[..., 0], planes @ [0.93, np.sqrt(1 - 0.93**2)]])
    )
    n_blocks, matched_ids = blocks.shape[1], set()
    for block in range(n_blocks):
        chains = subspaces.build_quantized_chains(blocks, block)
        for a, b in subspaces.range_join(
            chains,
            np.arange(300),
            np.arange(300, 600),
            subspaces.squared_distance_bound(0.93, n_blocks),
        ):
            matched_ids.update(
                a[
                    subspaces.within_distance_bounds(chains, a, b, 0.93, n_blocks)
                    & (b == a + 300)
                ]
            )
    assert len(matched_ids) == 300


def test_replicas_are_compact_and_balanced_across_regions_for_skewed_vectors(spark):
    vectors = np.random.default_rng(0).normal(size=(400, 256)) + 1.5
    points = spark.createDataFrame(
        list(enumerate(vectors.tolist())), "node long, embedding array<double>"
    )
    replicas = embeddings.replicate_to_regions(
        points.selectExpr("*", "'one' AS space"), 0.93, task_vectors=100
    ).collect()
    assert {len(replica.chain) for replica in replicas} == {
        48
    } and "embedding" not in replicas[0]
    assert (
        max(Counter(replica.region for replica in replicas if replica.home).values())
        < 150
    )


def test_query_matches_brute_force(spark, data_dir):
    rows = (
        queries.read_table(spark, data_dir, "embeddings")
        .select("vec_id", "embedding", "label")
        .collect()
    )
    assert collect_sorted_rows(
        queries.embedding_components(spark, data_dir)
    ) == brute_force_components(rows)


def test_handles_extreme_magnitudes_null_and_duplicate_ids_and_empty_input(spark):
    rows = [
        (1, [1e300, 1e300], 0, ""),
        (2, [1e-300, 1e-300], 0, ""),
        (2, [1e-300, 1e-300], 0, ""),
        (None, [1.0, 1.0], 0, ""),
    ]
    result_df = embeddings.near_duplicates(spark.createDataFrame(rows, SCHEMA))
    assert collect_sorted_rows(result_df) == [
        (1, 2, 1, True),
        (2, 2, 1, False),
        (2, 2, 1, False),
        (None, 0, None, True),
    ]
    assert embeddings.near_duplicates(spark.createDataFrame([], SCHEMA)).count() == 0
