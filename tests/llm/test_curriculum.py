from collections import Counter

import pytest
from pyspark.sql.functions import spark_partition_id

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    sort_rows,
    generate_text,
    collect_sorted_rows,
    split_words,
)
from towerlake.llm import curriculum, queries


def expected_targets(sizes):
    weights = {
        source: (5, 2, 1)[i % 3]
        for i, source in enumerate(sorted(sizes, key=lambda name: (name is None, name)))
    }
    capped = {}
    while True:
        remaining_budget, total_weight = 1.5 * sum(sizes.values()) - sum(
            capped.values()
        ), sum(w for s, w in weights.items() if s not in capped)
        targets = {
            source: remaining_budget * w / total_weight
            for source, w in weights.items()
            if source not in capped
        }
        if not (
            over_cap := {
                source: 2 * sizes[source]
                for source, target in targets.items()
                if target > 2 * sizes[source]
            }
        ):
            return targets | capped
        capped |= over_cap


def assert_matches_targets(rows, actual_by_id):
    sizes, sampled_words = Counter(), Counter()
    for doc_id, text, source in rows:
        sizes[source] += len(split_words(text))
        sampled_words[source] += actual_by_id[doc_id].taken
    targets = expected_targets(sizes)
    for doc_id, text, source in rows:
        row = actual_by_id[doc_id]
        assert (row.size, row.source_size) == (len(split_words(text)), sizes[source])
        assert (
            row.target == pytest.approx(targets[source])
            and 0 <= row.taken <= 2 * row.size
        )
    assert sampled_words == pytest.approx(targets, abs=0.501)


def test_meets_targets_on_edge_cases_regardless_of_partitioning(spark, many_partitions):
    sources = ["a", "B", None, "é", "￿", "🙂", "a", "a"]
    rows = [(n, generate_text(n, n % 50), sources[n % 8]) for n in range(300)] + [
        (400, None, "silent"),
        (None, "no id", "B"),
    ]
    rows += [(500 + n, text, "odd") for n, text in enumerate(EDGE_CASE_TEXTS)]
    result_df = curriculum.plan_mix(documents(spark, rows)).taken()
    assert_matches_targets(rows, {row.doc_id: row for row in result_df.collect()})
    assert collect_sorted_rows(result_df) == collect_sorted_rows(
        curriculum.plan_mix(
            documents(spark, rows[::-1] + rows[:9], partitions=5)
        ).taken()
    )


def test_source_mix_query_meets_targets(spark, data_dir):
    rows = (
        queries.read_table(spark, data_dir, "documents")
        .select("doc_id", "text", "source")
        .collect()
    )
    assert_matches_targets(
        rows, {row.doc_id: row for row in queries.source_mix(spark, data_dir).collect()}
    )


def test_training_order_follows_schedules_across_partitions(spark, many_partitions):
    rows = [
        (n, "five words in each text", ("early", "late", "unwanted")[n % 3])
        for n in range(600)
    ]
    docs = documents(spark, rows + rows[:5])
    mix = curriculum.plan_mix(
        docs, {"early": (2, 1, 0), "late": (0, 1, 2)}, budget=4 / 3
    )
    copies = mix.copies().collect()
    assert Counter(copy.doc_id for copy in copies) == {
        n: 2 for n in range(600) if n % 3 < 2
    }
    for i, copy in enumerate(copies):
        assert copy.position == pytest.approx(5 * i + 2.5, abs=7)
    for progress in (0.25, 0.5, 0.75):
        late_source_count = sum(
            copy.doc_id % 3 for copy in copies[: int(800 * progress)]
        )
        assert late_source_count == pytest.approx(400 * progress**2, abs=1.5)
    first_positions = {copy.doc_id: copy.position for copy in reversed(copies)}
    assert collect_sorted_rows(
        mix.taken(), "doc_id", "taken", "first_position"
    ) == sort_rows(
        (n, 10 * (n in first_positions), first_positions.get(n)) for n in range(600)
    )
    ordered_df = mix.arrange(docs)
    assert ordered_df.columns == docs.columns
    assert [row.doc_id for row in ordered_df.collect()] == [
        copy.doc_id for copy in copies
    ]
    assert ordered_df.select(spark_partition_id()).distinct().count() > 1


@pytest.mark.parametrize("rows", [[], [(1, None), (2, " ")]])
def test_input_without_words_produces_empty_mix(spark, rows):
    docs = documents(spark, rows)
    mix = curriculum.plan_mix(docs)
    assert collect_sorted_rows(mix.taken(), "target", "taken") == [(0, 0)] * len(rows)
    assert mix.arrange(docs).count() == 0
