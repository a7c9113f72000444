import random
from collections import Counter
from fractions import Fraction
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    sort_rows,
    reference_connected_components,
    generate_text,
    collect_sorted_rows,
    split_words,
)
from towerlake.llm import graph, jaccard, queries


def brute_force_components(rows, width, threshold):
    def build_shingles(text):
        words = split_words(text)
        return {
            tuple(words[i : i + width])
            for i in range(max(len(words) - width + 1, bool(words)))
        }

    shingle_sets = {doc_id: build_shingles(text) for doc_id, text in rows}
    min_similarity = Fraction(str(threshold))
    edges = [
        (a, b)
        for (a, x), (b, y) in combinations(shingle_sets.items(), 2)
        if x and len(x & y) >= min_similarity * len(x | y)
    ]
    components = reference_connected_components(shingle_sets, edges)
    degrees = Counter(node for edge in edges for node in edge)
    return sort_rows(
        (doc_id, len(shingles), components[doc_id], degrees[doc_id])
        for doc_id, shingles in shingle_sets.items()
    )


def generate_near_duplicate_families(seed):
    """Generate clusters of incrementally edited texts, so that many pairs fall near the similarity threshold."""
    rng, texts = random.Random(seed), []
    for cluster_id, (n_words, n_variants) in enumerate(
        [(120, 150), (60, 40), (12, 30), (4, 10), (300, 5)]
    ):
        variants = [generate_text(cluster_id, n_words).split()]
        for _ in range(n_variants):
            words = list(rng.choice(variants[-4:]))
            pos = rng.randrange(len(words))
            words[pos : pos + rng.randint(0, 1)] = [
                f"new{rng.randrange(999)}"
            ] * rng.randint(len(words) < 3, 1)
            variants.append(words)
        texts += [" ".join(words) for words in variants]
    texts += [
        f"{generate_text(99, 80)} {generate_text(100 + n, n)}" for n in range(40)
    ] + [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS]
    rng.shuffle(texts)
    return list(enumerate(texts))


@pytest.mark.parametrize(
    "width, threshold, task_load",
    [(3, 0.9, 500_000), (3, 0.9, 8_000), (5, 0.8, 12_000), (1, 0.5, 9_000)],
)
def test_degrees_and_components_match_brute_force(spark, width, threshold, task_load):
    rows = generate_near_duplicate_families(width)
    result_df = jaccard.jaccard_join(
        documents(spark, rows), width, threshold, task_load
    )
    assert collect_sorted_rows(result_df) == brute_force_components(
        rows, width, threshold
    )


def generate_edited_copies(n_docs, most_edits):
    """Generate an original document and copies that each replace 1 to `most_edits` words with a copy-specific word."""
    rng = random.Random(n_docs)
    original = [f"word{i}" for i in range(150)]
    edits_per_doc = [
        set(),
        *(
            set(rng.sample(range(150), rng.randint(1, most_edits)))
            for _ in range(n_docs - 1)
        ),
    ]
    return [
        (
            doc_id,
            " ".join(
                f"own{doc_id}" if i in edit_positions else word
                for i, word in enumerate(original)
            ),
        )
        for doc_id, edit_positions in enumerate(edits_per_doc)
    ]


@pytest.mark.parametrize("count_links", [True, False])
def test_cluster_with_dense_core_and_outliers_matches_brute_force(spark, count_links):
    rows = generate_edited_copies(300, most_edits=4) + [
        (1000 + doc_id, text) for doc_id, text in generate_near_duplicate_families(0)
    ]
    rows += [(2000 + doc_id, text) for doc_id, text in rows[:40]]
    result_df = jaccard.jaccard_join(
        documents(spark, rows), 3, 0.9, task_load=30_000, count_links=count_links
    )
    assert collect_sorted_rows(result_df) == sort_rows(
        row[: len(result_df.columns)] for row in brute_force_components(rows, 3, 0.9)
    )


def test_dense_cluster_skips_tile_join(spark, monkeypatch):
    monkeypatch.setattr(jaccard, "_join_tile", lambda *_, **__: 1 / 0)
    result_df = jaccard.jaccard_join(
        documents(spark, generate_edited_copies(2000, most_edits=1)),
        3,
        0.9,
        task_load=50_000,
    )
    assert set(collect_sorted_rows(result_df, "component_id", "n_links")) == {(0, 1999)}


def test_tile_join_comparisons_scale_linearly_with_cluster_size(monkeypatch):
    comparison_counts = Counter()
    original_overlaps_with = jaccard._ShingleSets.overlaps_with

    def spy_overlaps_with(shingle_sets, other_sets):
        overlaps = original_overlaps_with(shingle_sets, other_sets)
        return lambda row, window: comparison_counts.update(
            {n_docs: window.stop - window.start}
        ) or overlaps(row, window)

    monkeypatch.setattr(jaccard._ShingleSets, "overlaps_with", spy_overlaps_with)
    for n_docs in (500, 1000):
        ids = np.arange(n_docs)
        all_true = np.ones(n_docs, bool)
        shingles = [
            [-1 - doc_id if i == doc_id % 100 else i for i in range(100)]
            for doc_id in range(n_docs)
        ]
        join_metadata = {
            "home": all_true,
            "partner": all_true,
            "copies": all_true.astype(np.int64),
        }
        tile = pa.table(
            {"node": ids, "first_id": ids, "shingles": shingles, **join_metadata}
        )
        assert (
            jaccard._join_tile(tile, Fraction(9, 10))["n_links"].to_pylist()
            == [n_docs - 1] * n_docs
        )
    assert comparison_counts[1000] <= 2 * comparison_counts[500] < 500 * 50


def test_query_matches_brute_force(spark, data_dir):
    rows = (
        queries.read_table(spark, data_dir, "documents")
        .select("doc_id", "text")
        .collect()
    )
    assert collect_sorted_rows(
        queries.jaccard_components(spark, data_dir)
    ) == brute_force_components(rows, 3, 0.9)


def test_handles_exact_threshold_and_null_and_duplicate_ids(spark):
    nine_words = "a b c d e f g h i"
    eight_words = "p q r s t u v w"
    rows = [
        (1, nine_words),
        (2, f"{nine_words} J"),
        (3, eight_words),
        (4, f"{eight_words} x"),
        (None, nine_words),
        (5, "y z"),
        (5, "y z"),
        (6, "z y"),
    ]
    docs = documents(spark, rows)
    result_df = jaccard.jaccard_join(docs, width=1, threshold=0.9)
    expected = [(1, 1), (2, 1), (3, 3), (4, 4), (5, 5), (5, 5), (6, 5), (None, None)]
    assert collect_sorted_rows(result_df, "doc_id", "component_id") == expected
    deduped_df = jaccard.drop_near_duplicates(docs, width=1, threshold=0.9)
    assert (deduped_df.columns, collect_sorted_rows(deduped_df, "doc_id")) == (
        docs.columns,
        [(1,), (3,), (4,), (5,), (5,), (None,)],
    )


def test_handles_empty_input(spark):
    assert jaccard.drop_near_duplicates(documents(spark, [])).count() == 0


def test_connected_components_of_long_path_and_large_star(spark):
    path = random.Random(0).sample(range(300), 300)
    edges = [
        *zip(path, path[1:]),
        *((2000, leaf) for leaf in range(1000, 1500)),
        (7, 7),
    ]
    result_df = graph.components(spark.createDataFrame(edges, "a long, b long"))
    assert dict(result_df.collect()) == reference_connected_components(
        {node for edge in edges for node in edge}, edges
    )
