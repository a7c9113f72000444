"""Tests for the conversation prefix trie. All conversations are synthetic."""

import random
from collections import defaultdict
from contextlib import closing
from hashlib import sha256

import pytest
from pyspark.sql.functions import lit

from tests.llm.corpus import EDGE_CASE_TEXTS, sort_rows, collect_sorted_rows
from towerlake.llm import prefix_trie, time_forward
from towerlake.sources.scratch import create_small_df

CONFLICTING_COLUMNS = (
    "depth",
    "node",
    "parent",
    "shard",
    "row",
    "place",
    "count",
    "digest",
)


def make_turns_df(spark, rows):
    turns = create_small_df(
        spark, rows, "conv_id long, turn long, role string, text string"
    ).repartition(3)
    return turns.withColumns({name: lit("extra") for name in CONFLICTING_COLUMNS})


def group_by_conversation(rows):
    conversations = defaultdict(list)
    normalized_rows = [
        (conv_id, turn, role or "", text or "")
        for conv_id, turn, role, text in rows
        if conv_id is not None
    ]
    for conv_id, _, role, text in sorted(
        normalized_rows, key=lambda row: (row[1] is not None, row[1] or 0, *row[2:])
    ):
        conversations[conv_id].append((role, text))
    return dict(conversations)


def reference_trie(conversations):
    ids_by_prefix = defaultdict(list)
    for conv_id, turns in sorted(conversations.items()):
        for depth in range(len(turns) + 1):
            ids_by_prefix[tuple(turns[:depth])].append(conv_id)
    for node, conv_ids in ids_by_prefix.items():
        subtree = [prefix for prefix in ids_by_prefix if prefix[: len(node)] == node]
        parents = {prefix[:-1] for prefix in subtree if prefix}
        terminal_ids = ",".join(
            str(conv_id)
            for conv_id in conv_ids
            if len(conversations[conv_id]) == len(node)
        )
        yield (
            conv_ids[0],
            len(node),
            ids_by_prefix[node[:-1]][0] if node else None,
            len(conv_ids),
            sum(len(prefix) == len(node) + 1 for prefix in subtree),
            sum(prefix not in parents for prefix in subtree),
            sum(
                (len(ids_by_prefix[prefix]) - 1) * len(prefix[-1][1])
                for prefix in subtree
                if prefix
            ),
            sha256(terminal_ids.encode()).hexdigest(),
        )


def generate_branching_rows(seed):
    """Generate short conversations from a few texts (a third are identical) and two long ones that diverge late."""
    rng = random.Random(seed)
    texts_by_id = {
        c: ["hi", "é🙂"] if c % 3 == 0 else rng.choices(["hi", "é🙂", "no"], k=c % 9)
        for c in range(-40, 120)
    }
    texts_by_id |= {500: ["on"] * 40 + ["a"] * 9, 501: ["on"] * 40 + ["b"] * 20}
    return [
        (c, 10 * i, "ua"[i % 2], text)
        for c, texts in texts_by_id.items()
        for i, text in enumerate(texts)
    ]


@pytest.mark.parametrize("span", [1, 3, None, 1000])
def test_trie_matches_reference_for_any_span(spark, many_partitions, span):
    rows = generate_branching_rows(span)
    result_df = prefix_trie.prefix_trie(make_turns_df(spark, rows), span=span)
    assert collect_sorted_rows(result_df) == sort_rows(
        reference_trie(group_by_conversation(rows))
    )


def test_queue_spills_and_small_batches_do_not_affect_result(spark, monkeypatch):
    monkeypatch.setattr(time_forward, "QUEUE_MESSAGES", 3)
    monkeypatch.setattr(prefix_trie, "_IDS_PER_PIECE", 4)
    rows = generate_branching_rows(0)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "5")
    try:
        actual = collect_sorted_rows(
            prefix_trie.prefix_trie(make_turns_df(spark, rows), span=12)
        )
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert actual == sort_rows(reference_trie(group_by_conversation(rows)))


def test_handles_nulls_ties_duplicates_long_texts_and_empty_conversations(
    spark, many_partitions
):
    rows = [
        (c, turn, "user", text)
        for c in (1, 2)
        for turn, text in enumerate(EDGE_CASE_TEXTS)
    ]
    rows += [
        (3, None, None, None),
        (3, -5, "", "x"),
        (4, 0, "", ""),
        (4, 1, None, "x"),
        (None, 0, "user", "lost"),
    ]
    rows += [
        (5, 0, "b", "a"),
        (5, 0, "a", "z" * 99 + "2"),
        (5, 0, "a", "z" * 99 + "1"),
        (5, 0, "b", "a"),
    ]
    rows += [(6, 1, "a", "z" * 99 + "1"), (6, 2, "a", "z" * 99 + "2"), (6, 3, "b", "a")]
    rows += [(7, 0, "a:b", "c"), (8, 0, "a", "b:c")]
    conv_ids_df = create_small_df(
        spark, [(0,), (1,), (10,), (10,), (None,)], "conv_id long"
    )
    result_df = prefix_trie.prefix_trie(make_turns_df(spark, rows), conv_ids_df)
    assert collect_sorted_rows(result_df) == sort_rows(
        reference_trie(group_by_conversation(rows) | {0: [], 10: []})
    )


def test_empty_input_produces_no_nodes(spark):
    assert prefix_trie.prefix_trie(make_turns_df(spark, [])).count() == 0


def test_queue_spills_to_disk_preserves_order_and_cleans_up_files(tmp_path):
    rng, pending = random.Random(1), defaultdict(list)
    with closing(time_forward.SpillingQueue(tmp_path.as_uri(), capacity=1500)) as queue:
        for step in range(3000):
            assert sorted(queue.pop_all(step)) == sorted(pending.pop(step, []))
            for message in [(step + rng.randint(1, 2000), step) for _ in range(4)]:
                queue.push(message)
                pending[message[0]].append(message)
        assert list(tmp_path.iterdir())
    assert not list(tmp_path.iterdir())
