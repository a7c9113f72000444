import math
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    collect_sorted_rows,
    split_words,
)
from towerlake.llm import context_mixing, queries


def assert_counts_match_reference(rows, actual, is_held_out):
    counts = Counter(
        token
        for doc_id, text in rows
        if not is_held_out(doc_id)
        for token in [*split_words(text), None]
    )
    total = counts.total()
    assert len(actual) == len(rows)
    for row in actual:
        tokens = [*split_words(dict(rows)[row.doc_id]), None]
        n_known = sum(token in counts for token in tokens)
        assert row[1:5] == (is_held_out(row.doc_id), len(tokens), n_known, total)
        base_score = sum(
            math.log10((counts[token] + 1) / (total + len(counts) + 1))
            for token in tokens
        )
        assert (
            row.base_score == pytest.approx(base_score, rel=1e-9, abs=1e-9)
            and -math.inf < row.score < 0
        )


def test_word_counts_are_exact_and_in_distribution_text_costs_less(spark):
    # Deliberately scrambled text, which should get a low probability from the model.
    scrambled = "".join(
        random.Random(0).sample(generate_text(900, 300), len(generate_text(900, 300)))
    )
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, *(generate_text(n, 200) for n in range(50))]),
        (3, "one"),
        (None, "no id"),
    ]
    rows += [
        (900, generate_text(900, 300)),
        (901, scrambled),
        (902, generate_text(900, 300).replace("k", "K")),
        (903, None),
        (904, ""),
    ]
    actual = context_mixing.score_texts(
        documents(spark, rows), col("doc_id") >= 900, common_words=200
    ).collect()
    assert_counts_match_reference(rows, actual, lambda doc_id: (doc_id or 0) >= 900)
    costs = {row.doc_id: row.bits_per_byte for row in actual}
    assert costs[900] < 2.2 < 5 < costs[901]
    # The two empty training texts are scored with leave-one-out counts, so they cost more than the held-out ones.
    assert costs[900] == costs[902] and costs[903] == costs[904] < costs[0] == costs[1]


def test_probabilities_sum_to_one_and_training_reduces_cost(spark):
    model = context_mixing.train(
        documents(spark, [(n, generate_text(n, 500)) for n in range(40)])
    )
    counts = model.counts.toArrow()
    mixer = model.mixer
    events, _ = context_mixing.extract_events(pa.array([generate_text(99, 1000)]))
    for context in events[[0, 5, 50]] >> 8 << 8:
        costs = context_mixing.compute_bit_costs(
            context | np.arange(256, dtype=np.uint64), counts, mixer
        )
        assert (2.0**-costs).sum() == pytest.approx(1, abs=1e-4)
    untrained_mixer = context_mixing.train(documents(spark, [])).mixer
    assert (
        context_mixing.compute_bit_costs(events, counts, mixer).sum()
        < context_mixing.compute_bit_costs(events, counts, untrained_mixer).sum()
    )


def text_to_symbols(text):
    return (text or "").encode().lower() + b"\xff"


def bit_contexts(prefix, byte):
    """Yield the position, tree node (a leading 1 plus the preceding bits), value and context keys of each bit."""
    window = (b"\xff" * 4 + prefix[-7:])[-7:]
    word = re.search(rb"[\xff\x20\x09-\x0d]?[^\xff\x20\x09-\x0d]*\Z", window)[0]
    contexts = [
        int.from_bytes(window[len(window) - size :])
        for size in (0, 1, 2, 3, 4, max(4, len(word)))
    ]
    for pos in range(8):
        node = (byte | 0x100) >> 8 - pos
        yield pos, node, byte >> 7 - pos & 1, [
            (predictor, context, node) for predictor, context in enumerate(contexts)
        ]


def reference_byte_probability(byte, prefix, bit_counts, mixer, is_counted):
    """Compute the probability of a byte under the shared model, one bit at a time."""
    prob = 1
    for pos, node, bit, contexts in bit_contexts(prefix, byte):
        counts = [
            [
                bit_counts[key, value] - (is_counted and value == bit) + 0.1
                for value in (0, 1)
            ]
            for key in contexts
        ]
        logits = [math.log(ones / zeros) for zeros, ones in counts]
        inputs = [
            *logits,
            *(
                logit * sum(pair) / (sum(pair) + 8)
                for logit, pair in zip(logits, counts)
            ),
            1,
        ]
        weights = mixer.weights[
            :, 8 * sum(sum(pair) > 0.5 for pair in counts) + pos
        ].tolist()
        mixed = min(max(np.dot(weights, inputs), -12), 11.999)
        refined = mixed + np.interp(
            mixed, range(-12, 13), mixer.corrections[25 * node : 25 * node + 25]
        )
        prob /= 1 + math.exp(-refined if bit else refined)
    return prob


def reference_text_bits(text, bit_counts, mixer, is_counted):
    """Compute a text's cost in bits sequentially, with an adaptive match model that predicts from earlier bytes."""
    data = text_to_symbols(text)
    next_byte_by_prefix = {}
    match_length = 0
    total_bits = 0
    observed, expected = (defaultdict(lambda: [2, 2]) for _ in range(2))
    for i, byte in enumerate(data):
        prefix = data[max(0, i - 12) : i]
        bucket = min(match_length.bit_length(), 6)
        prob = reference_byte_probability(byte, prefix, bit_counts, mixer, is_counted)
        predicted = next_byte_by_prefix.get(prefix)
        if predicted is not None:
            prior, (misses, hits), (expected_misses, expected_hits) = (
                reference_byte_probability(
                    predicted, prefix, bit_counts, mixer, is_counted
                ),
                observed[bucket],
                expected[bucket],
            )
            odds = (
                prior
                / (1 - prior)
                * (hits / misses)
                / (expected_hits / expected_misses)
            )
            prob = (
                odds / (1 + odds)
                if byte == predicted
                else prob / (1 - prior) / (1 + odds)
            )
            observed[bucket][byte == predicted] += 1
            expected[bucket] = [expected_misses + 1 - prior, expected_hits + prior]
        next_byte_by_prefix[prefix], match_length, total_bits = (
            byte,
            (match_length + 1) * (byte == predicted),
            total_bits - math.log2(prob),
        )
    return total_bits


def random_characters(seed, length):
    """Generate synthetic random text with enough distinct contexts that some would collide in a hash table."""
    return "".join(
        random.Random(seed).choices(
            "abcdefghijklmnopqrstuvwxyz0123456789 é漢\0", k=length
        )
    )


def test_scores_match_sequential_bitwise_reference(spark, monkeypatch, many_partitions):
    repetitive_text = "".join(
        f"{generate_text(5, 12)} {random_characters(n, n % 3)}" for n in range(9)
    )
    train_rows = list(
        enumerate(
            [
                *(random_characters(n, 1000) for n in range(12)),
                generate_text(0, 300),
                repetitive_text,
                None,
            ]
        )
    )
    rows = [
        *train_rows,
        *enumerate(
            [
                *(random_characters(n, 1000) for n in (11, 12)),
                generate_text(1, 50),
                repetitive_text[::-1],
                "\0" * 90,
            ],
            900,
        ),
    ]
    bit_counts = Counter(
        (key, bit)
        for data in (text_to_symbols(text) for _, text in train_rows)
        for i, byte in enumerate(data)
        for _, _, bit, keys in bit_contexts(data[:i], byte)
        for key in keys
    )
    monkeypatch.setattr(context_mixing, "SHARD_EVENTS", 4000)
    *_, mixer = context_mixing.train(documents(spark, train_rows))
    actual = context_mixing.score_texts(
        documents(spark, rows), col("doc_id") >= 900, common_events=300
    ).collect()
    assert len(actual) == len(rows)
    for row in actual:
        text = dict(rows)[row.doc_id]
        expected_bits = reference_text_bits(
            text, bit_counts, mixer, is_counted=not row.held_out
        )
        assert row.bits_per_byte == pytest.approx(
            expected_bits / len(text_to_symbols(text)), rel=1e-5
        )


def test_noise_costs_more_than_prose_in_both_folds_and_repetition_is_cheap(spark):
    rows = [
        *((n, generate_text(n, 200)) for n in range(60)),
        (100, random_characters(1, 2000)),
        (101, random_characters(2, 2000)),
    ]
    scores_df = context_mixing.score_texts(
        documents(spark, [*rows, (105, random_characters(3, 40) * 200)]),
        col("doc_id") % 5 == 0,
    )
    costs = dict(scores_df.select("doc_id", "bits_per_byte").collect())
    assert costs[105] < 0.2 and max(costs[n] for n in range(60)) < 2.5 < 4.5 < min(
        costs[100], costs[101]
    )


def test_broadcast_and_join_paths_give_same_scores(spark, many_partitions):
    rows = [
        *enumerate(
            [*EDGE_CASE_TEXTS, "\0" * 9, *(generate_text(n, 200) for n in range(20))]
        ),
        (3, "one"),
        (None, "no id"),
    ]
    docs = documents(spark, rows)
    held_out = col("doc_id") % 4 == 2
    broadcast_scores = collect_sorted_rows(context_mixing.score_texts(docs, held_out))
    for limit in (0, 500):
        assert (
            collect_sorted_rows(
                context_mixing.score_texts(docs, held_out, common_events=limit)
            )
            == broadcast_scores
        )


def test_held_out_texts_are_counted_separately_and_excluded_from_training(spark):
    train_rows = [(n, generate_text(n, 100)) for n in range(10)]
    baseline = context_mixing.train(documents(spark, train_rows))
    with_held_out = context_mixing.train(
        documents(spark, [*train_rows, (10, random_characters(0, 500))]),
        col("doc_id") == 10,
    )
    assert collect_sorted_rows(with_held_out.counts) == collect_sorted_rows(
        baseline.counts
    )
    assert all(map(np.array_equal, with_held_out.mixer, baseline.mixer))
    assert with_held_out.events.agg(F.sum("n_held_out")).first()[0] == len(
        text_to_symbols(random_characters(0, 500))
    )


@pytest.mark.parametrize("size", [0, 1, 3, 4095])
def test_cost_table_returns_stored_costs_and_zero_for_unknown_events(size):
    events = np.random.default_rng(size).integers(
        2**63, size=size + 1000, dtype=np.uint64
    )
    events[0] = 0
    costs = np.arange(1, 2 * size + 1, dtype=np.float32).reshape(size, 2)
    cost_table = context_mixing._EventCostTable(events[:size], costs)
    for cost_index in (0, 1):
        assert cost_table.of(events, cost_index).tolist() == [
            *costs[:, cost_index],
            *[0] * 1000,
        ]


def test_event_context_is_four_bytes_or_longer_word_prefix():
    events, offsets = context_mixing.extract_events(pa.array(["", "Ab cdefghijk"]))
    event_bytes = [int(event).to_bytes(8).lstrip(b"\0") for event in events]
    assert offsets.tolist() == [0, 1, 14]
    assert event_bytes[:2] == [b"\xff" * 5, b"\xff" * 4 + b"a"]
    assert event_bytes[7:] == [
        b" cdef",
        b" cdefg",
        b" cdefgh",
        b" cdefghi",
        b"cdefghij",
        b"defghijk",
        b"efghijk\xff",
    ]


def test_untrained_model_costs_eight_bits_per_byte(spark):
    (row,) = context_mixing.score_texts(
        documents(spark, [(1, "abc")]), lit(True)
    ).collect()
    assert (row.bits_per_byte, row.n_known, row.train_tokens, row.base_score) == (
        pytest.approx(8),
        0,
        0,
        0,
    )
    assert context_mixing.score_texts(documents(spark, []), lit(False)).count() == 0


def test_language_model_scores_query_holds_out_one_of_seven_folds(spark, data_dir):
    rows = (
        queries.read_table(spark, data_dir, "documents")
        .select("doc_id", "text")
        .collect()
    )
    actual = queries.language_model_scores(spark, data_dir).collect()
    assert_counts_match_reference(
        rows, actual, lambda doc_id: zlib.crc32(str(doc_id).encode()) % 7 == 2
    )
