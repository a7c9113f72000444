import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    collect_sorted_rows,
)
from towerlake.llm import quality, queries
from towerlake.operators import joins

LABELS_SCHEMA = "doc_id long, quality int, text string"


def generate_low_quality_text(seed):
    """Generate deliberately corrupted text: symbol-heavy, repetitive or uppercase, depending on the seed."""
    return [
        generate_text(seed, 80).replace(" ", "### "),
        generate_text(seed, 3) * 30,
        generate_text(seed, 60).upper(),
    ][seed % 3]


@pytest.fixture(scope="module")
def model(spark):
    docs = documents(
        spark,
        [
            (
                n,
                (
                    generate_low_quality_text(n)
                    if n % 5 == 0
                    else generate_text(n, 30 + n)
                ),
            )
            for n in range(200)
        ],
    )
    labels = [(n, int(n % 5 > 0), "extra") for n in range(200)] + [
        (1, 1, ""),
        (2, None, ""),
        (None, 0, ""),
        (3, 7, ""),
    ]
    return quality.train(
        docs, spark.createDataFrame(labels, LABELS_SCHEMA), max_examples=100
    )


def test_filters_unseen_low_quality_docs_and_preserves_columns(spark, model):
    docs = documents(
        spark,
        [
            (n, generate_low_quality_text(n) if n < 1030 else generate_text(n, 100))
            for n in range(1000, 1100)
        ],
    )
    assert collect_sorted_rows(
        quality.filter_accepted(docs, model)
    ) == collect_sorted_rows(docs.filter("doc_id >= 1030"))


def test_edge_case_scores_depend_only_on_text(spark, model):
    rows = [(n, text, "a") for n, text in enumerate(EDGE_CASE_TEXTS)] + [
        (None, text, None) for text in EDGE_CASE_TEXTS
    ]
    scores = set(
        collect_sorted_rows(
            documents(spark, rows).select("text", quality.score(model).alias("score"))
        )
    )
    assert len(scores) == len(EDGE_CASE_TEXTS) and all(
        0 <= score <= 1 for _, score in scores
    )
    assert dict(scores)[None] == dict(scores)[""]


@pytest.mark.parametrize(
    "labels", [[], [(1, 1, "")], [(1, 0, "")], [(1, 0, ""), (1, 1, "")]]
)
def test_accepts_all_docs_without_preference_pairs(spark, labels):
    docs = documents(spark, [(1, "some words"), (2, None)])
    assert (
        quality.filter_accepted(
            docs, quality.train(docs, spark.createDataFrame(labels, LABELS_SCHEMA))
        ).count()
        == 2
    )


@pytest.mark.parametrize(
    "broadcast_rows", [1000, 0], ids=["labels broadcast", "features shuffled"]
)
def test_weights_minimize_pairwise_loss_and_threshold_matches_quantile(
    spark, monkeypatch, broadcast_rows
):
    monkeypatch.setattr(joins, "BROADCAST_ROWS", broadcast_rows)
    texts = [
        generate_low_quality_text(n) if n % 4 == 0 else generate_text(n, 30 + n)
        for n in range(40)
    ]
    is_positive = np.array([n % 4 > 0 and n != 7 for n in range(40)])
    labels = spark.createDataFrame(
        [(n, int(label), "") for n, label in enumerate(is_positive)], LABELS_SCHEMA
    )
    model = quality.train(documents(spark, enumerate(texts)), labels)

    terms = model.terms(quality.extract_text_features(pa.array(texts)))
    differences = np.array(
        [
            positive - negative
            for positive in terms[is_positive]
            for negative in terms[~is_positive]
        ]
    )
    weights = np.zeros(terms.shape[1])
    for _ in range(20_000):
        neg_gradient = (
            differences / (1 + np.exp(differences @ weights))[:, None]
        ).mean(axis=0)
        weights += 0.002 * (len(texts) * neg_gradient - quality.L2_PENALTY * weights)
    assert np.linalg.norm(model.weights - weights) < 0.05 * np.linalg.norm(weights)
    assert model.threshold == pytest.approx(
        np.sort(terms @ model.weights)[10:12].mean()
    )


def test_preference_pairs_cover_every_example_in_large_sample():
    assert [
        len(set(indices)) for indices in quality.build_preference_pairs(90_000, 7)
    ] == [90_000, 7]


def test_handles_empty_input(spark):
    docs = documents(spark, [])
    assert (
        quality.filter_accepted(
            docs,
            quality.train(docs, spark.createDataFrame([(1, 1, "")], LABELS_SCHEMA)),
        ).count()
        == 0
    )


def test_query_is_accurate_on_held_out_labels(spark, data_dir):
    larger_data_dir = data_dir.replace("sf0.001", "sf0.01")
    scores = queries.quality_scores(spark, larger_data_dir).join(
        queries.read_table(spark, larger_data_dir, "labels"), "doc_id"
    )
    held_out = scores.filter("held_out").collect()
    assert {row.quality for row in held_out} == {0, 1}
    assert sum(row.predicted == row.quality for row in held_out) >= 0.97 * len(held_out)
