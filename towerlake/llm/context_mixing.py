"""Language model scoring with online logistic context mixing.

Each text is predicted bit by bit, with A-Z lowercased and an end-of-text byte appended. Six predictors count zeros and
ones, each conditioned on the previous 0 to 4 bytes or on up to 7 bytes of the current word. A mixer computes a weighted
sum of their logits, with the weight set gated on the bit position and on how many predictors have seen their context.
An adaptive probability map then refines the mixed estimate. The resulting code length in bits is the text's cost.

Counts are exact and cover every training byte. They are stored in a Spark table keyed by the raw context, so they grow
with the corpus, and each task receives only the contexts of its own shard. The mixer and the map are trained by online
gradient descent over the training bytes, using leave-one-out counts so that they learn how the predictors perform on
unseen text. Shards are trained in parallel and their parameters are averaged.

Every text starts from this shared model, so scores do not depend on partitioning, and each (context, byte) pair is
predicted only once. The most frequent costs are broadcast for local lookup and the rest are joined. Training texts are
also scored with leave-one-out counts; otherwise noise would be memorized and appear predictable. The final stage,
`towerlake.llm.match_model`, continues to adapt within each text.

Each input row produces one output row, including duplicates and rows with a null id. A null text is treated as empty
and costs only its end-of-text byte. Texts are never truncated, other columns are ignored, and empty input produces an
empty result. Without training texts, every bit that is not part of a repeated sequence costs one bit.
"""

import math
from collections.abc import Callable, Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    avg,
    coalesce,
    col,
    collect_list,
    count,
    lit,
    monotonically_increasing_id,
    pmod,
    posexplode,
    shiftright,
    sort_array,
    struct,
    when,
    xxhash64,
)

from towerlake.llm import match_model
from towerlake.llm.batches import (
    sizes_to_offsets,
    split_batches,
    slice_by_size,
    get_list_offsets,
    to_list_array,
    sum_segments,
    select_texts,
    to_utf8_buffer,
)
from towerlake.llm.unigrams import (
    MAX_COMMON_WORDS,
    select_most_frequent,
    count_words,
    finalize_scores,
    broadcast_common_words,
    compute_partial_scores,
)
from towerlake.sources.scratch import materialize, materialized

END_OF_TEXT = 0xFF
# An event packs eight bytes into one integer: the lowest is the byte to predict, preceded by up to seven context bytes
# truncated at the start of the word. The nearest four are always kept. These masks select each predictor's context.
CONTEXT_MASKS = np.array(
    [0, 0xFF00, 0xFFFF00, 0xFFFFFF00, 0xFFFFFFFF00, 0xFFFFFFFFFFFFFF00], np.uint64
)
# Maximum number of events whose costs are broadcast. The rest are joined, so this does not affect scores.
MAX_BROADCAST_EVENTS = 1_000_000
# The cost of an event in a training text and in a held-out text.
COST_COLUMNS = ("training_cost", "held_out_cost")
SHARD_EVENTS = 250_000
LEARNING_RATE = 0.03
# Index of the predictor with the longest context. Its counts are the same as the event counts.
_LONGEST_CONTEXT_INDEX = len(CONTEXT_MASKS) - 1
# Safe sentinel: eight end-of-text bytes cannot form an event, since only four bytes are kept across a word boundary.
_EMPTY_SLOT = np.uint64(2**64 - 1)
_NUM_GATES = 8 * (len(CONTEXT_MASKS) + 1)
_NUM_INPUTS = 2 * len(CONTEXT_MASKS) + 1
# The probability map stores a correction for each integer logit from -_MAX_LOGIT to _MAX_LOGIT.
_MAX_LOGIT = 12
# Costs are quantized to multiples of this value so that their sum does not depend on summation order.
_COST_UNIT = 2.0**-24
_PREDICT_EVENTS = 1024
_STEP_EVENTS = 512
_GATHER_EVENTS = 1_500_000
_CHUNK_BYTES, _TALLY_BYTES = 1 << 19, 8 << 20


class Mixer(NamedTuple):
    """Gated mixer weights and the probability map's corrections for each partial byte."""

    weights: np.ndarray
    corrections: np.ndarray


class ContextMixingModel(NamedTuple):
    """The mixer and the training counts (``n``) per ``event`` and per (``predictor``, ``context``, ``byte``).

    The events table also holds each event's count in the held-out texts (``n_held_out``).
    """

    events: DataFrame
    counts: DataFrame
    mixer: Mixer


@materialized
def score_texts(
    docs: DataFrame,
    held_out: Column,
    common_words: int = MAX_COMMON_WORDS,
    common_events: int = MAX_BROADCAST_EVENTS,
) -> DataFrame:
    """Train on the documents that are not ``held_out``, then score all documents.

    Returns:
        One row per document with ``doc_id``, ``held_out``, ``score`` (log10 probability) and ``bits_per_byte``, plus
        ``n_tokens``, ``n_known``, ``train_tokens`` and ``base_score`` from the `towerlake.llm.unigrams` word counts.
    """
    texts = _with_held_out_flag(docs, held_out)
    costs = materialize(compute_event_costs(train(docs, held_out)))
    unigrams = count_words(texts.filter(~col("held_out")))
    broadcasts = {
        "costs": _broadcast_common_costs(costs, common_events),
        "common": broadcast_common_words(unigrams, common_words),
    }
    scored = texts.mapInArrow(
        partial(_score_batches, **broadcasts),
        "doc_id long, held_out boolean, bits double, n_bytes long, rare_events array<long>, "
        "outcomes array<byte>, guess_costs array<float>, rare_guesses array<long>, "
        "n_tokens long, n_known long, log_counts double, rare array<string>",
    )
    scored = materialize(scored.withColumn("row", monotonically_increasing_id()))
    ordered_costs = sort_array(collect_list(struct("pos", "cost")))["cost"]
    scores = (
        finalize_scores(scored.drop("rare_events", "rare_guesses"), unigrams)
        .join(
            _join_event_costs(scored, "rare_events", costs).agg(
                F.sum("cost").alias("rare_bits")
            ),
            "row",
            "left",
        )
        .join(
            _join_event_costs(scored, "rare_guesses", costs).agg(
                ordered_costs.alias("rare_costs")
            ),
            "row",
            "left",
        )
    )
    bits_saved = arrow_udf(_compute_bits_saved, "double")(
        "outcomes", "guess_costs", "rare_costs"
    )
    bits = col("bits")
    return scores.withColumn(
        "bits", bits + coalesce("rare_bits", lit(0.0)) - bits_saved
    ).select(
        "doc_id",
        "held_out",
        "n_tokens",
        "n_known",
        "train_tokens",
        "base_score",
        (-bits * math.log10(2)).alias("score"),
        (bits / col("n_bytes")).alias("bits_per_byte"),
    )


def train(docs: DataFrame, held_out: Column | bool = False) -> ContextMixingModel:
    """Fit the predictor counts and the mixer on all bytes of the documents that are not ``held_out``."""
    partial_counts = (
        _with_held_out_flag(docs, held_out)
        .drop("doc_id")
        .mapInArrow(_count_events, "event long, n long, n_held_out long")
    )
    events = materialize(
        partial_counts.groupBy("event").agg(
            *(F.sum(name).alias(name) for name in ("n", "n_held_out"))
        )
    )
    train_events = events.filter(col("n") > 0).drop("n_held_out")
    n_events, n_bytes = train_events.agg(count("*"), F.sum("n")).first()

    byte = col("event").bitwiseAND(0xFF).cast("int").alias("byte")
    shorter_counts = _sum_counts(train_events, _truncated_event()).select(
        _explode_shorter_contexts(), byte, "n"
    )
    longest_counts = train_events.select(
        lit(_LONGEST_CONTEXT_INDEX).alias("predictor"),
        (col("event") - byte).alias("context"),
        byte,
        "n",
    )
    counts = materialize(
        _sum_counts(shorter_counts, "predictor", "context", "byte")
    ).unionByName(longest_counts)

    mixer = _init_mixer()
    if n_events:
        shard_parameters = _apply_per_shard(
            train_events,
            counts,
            lambda shard, context_counts: _train_shard(
                shard, context_counts, n_bytes / n_events
            ),
            "place int, value double",
        )
        means = (
            shard_parameters.groupBy("place")
            .agg(avg(col("value").cast("decimal(18,9)")))
            .collect()
        )
        parameters = np.array([value for _, value in sorted(means)], np.float32)
        weights, corrections = np.split(parameters, [mixer.weights.size])
        mixer = Mixer(weights.reshape(mixer.weights.shape), corrections)
    return ContextMixingModel(events, counts, mixer)


def compute_event_costs(model: ContextMixingModel) -> DataFrame:
    """Return each distinct ``event`` with its total count ``n`` across both splits and its `COST_COLUMNS` in bits.

    The cost is 0 for a split (training or held-out) in which the event does not occur.
    """
    events, counts, mixer = model

    def compute_shard_costs(shard: pa.Table, context_counts: pa.Table) -> pa.Table:
        n = np.stack([shard["n"].to_numpy(), shard["n_held_out"].to_numpy()])
        kinds, rows = np.nonzero(n)
        costs = np.zeros(n.shape, np.float32)
        costs[kinds, rows] = compute_bit_costs(
            shard["event"].to_numpy().view(np.uint64)[rows],
            context_counts,
            mixer,
            kinds == 0,
        )
        return pa.table(
            {
                "event": shard["event"],
                "n": n.sum(axis=0),
                **dict(zip(COST_COLUMNS, costs, strict=True)),
            }
        )

    return _apply_per_shard(
        events,
        counts,
        compute_shard_costs,
        f"event long, n long, {COST_COLUMNS[0]} float, {COST_COLUMNS[1]} float",
    )


def extract_events(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return one event per byte, including end-of-text bytes, and each text's offsets into the events."""
    data, offsets = to_utf8_buffer(pc.ascii_lower(texts))
    # Pad each text with four end-of-text bytes so that its initial context does not depend on its position in the batch.
    padded = np.concatenate(
        [np.zeros(3, np.uint8), np.insert(data, np.repeat(offsets, 4), END_OF_TEXT)]
    )
    size = len(padded) - 7
    is_delimiter = (
        (padded == END_OF_TEXT)
        | (padded == 0x20)
        | ((padded >= 0x09) & (padded <= 0x0D))
    )
    has_delimiter = is_delimiter[6:-1] | is_delimiter[5:-2] | is_delimiter[4:-3]
    n_masked_bytes = np.zeros(size, np.uint8)
    for byte_index in (3, 2, 1):
        has_delimiter |= is_delimiter[byte_index : byte_index + size]
        n_masked_bytes += has_delimiter
    events = np.ndarray(size, ">u8", padded, strides=1) & (
        np.uint64(2**64 - 1) >> n_masked_bytes * 8
    )
    padding_indices = (offsets[1:] + 4 * np.arange(len(texts)))[:, None] + np.arange(
        1, 4
    )
    return np.delete(events, padding_indices.ravel()), offsets + np.arange(len(offsets))


def compute_bit_costs(
    events: np.ndarray,
    counts: pa.Table,
    mixer: Mixer,
    is_counted: np.ndarray | bool = False,
) -> np.ndarray:
    """Return the cost in bits of each event's byte under the shared model, given the counts for the events' contexts.

    Args:
        is_counted: For each event, whether the counts include this occurrence. If so, it is subtracted (leave-one-out).
    """
    is_counted = np.broadcast_to(is_counted, len(events))
    tables, slots = _bit_counts(events, counts)
    costs = np.empty(len(events), np.float32)
    for start in range(0, len(events), _PREDICT_EVENTS):
        batch = slice(start, start + _PREDICT_EVENTS)
        bits, prefixes = _unpack_event_bits(events[batch])
        inputs, gates = _build_mixer_inputs(
            _counts(tables, slots[:, batch]) - _bits_to_counts(bits) * is_counted[batch]
        )
        refined_logits, *_ = _apply_probability_map(
            _mix(inputs, gates, mixer), prefixes, mixer
        )
        costs[batch] = np.log1p(
            np.exp(np.where(bits, -refined_logits, refined_logits))
        ).sum(axis=0) / math.log(2)
    return np.ceil(costs / _COST_UNIT) * _COST_UNIT


def _with_held_out_flag(docs: DataFrame, held_out: Column | bool) -> DataFrame:
    return select_texts(docs, coalesce(lit(held_out), lit(False)).alias("held_out"))


def _sum_counts(counts: DataFrame, *keys: Column | str) -> DataFrame:
    return counts.groupBy(*keys).agg(F.sum("n").alias("n"))


def _truncated_event() -> Column:
    """Mask out the ``event`` bytes that only the longest context uses, which greatly reduces cardinality."""
    return (
        col("event")
        .bitwiseAND(int(CONTEXT_MASKS[_LONGEST_CONTEXT_INDEX - 1]) | 0xFF)
        .alias("event")
    )


def _explode_shorter_contexts() -> Column:
    """Explode an event into one (``predictor``, ``context``) row per predictor, excluding the longest context."""
    contexts = [
        col("event").bitwiseAND(mask)
        for mask in CONTEXT_MASKS[:_LONGEST_CONTEXT_INDEX].tolist()
    ]
    return posexplode(array(*contexts)).alias("predictor", "context")


def _apply_per_shard(
    events: DataFrame,
    counts: DataFrame,
    func: Callable[[pa.Table, pa.Table], pa.Table],
    schema: str,
) -> DataFrame:
    """Apply ``func`` to each shard of distinct events and the counts for all of their contexts.

    Contexts are deduplicated per shard before the join, so frequent ones do not become hot keys. Events are sharded by
    their longest context, so that predictor's counts, which make up most of the counts, are co-located and need no join.

    Args:
        events: All training events with their count ``n``, plus any other events with ``n`` set to 0.
    """

    def apply_with_local_counts(shard: pa.Table, joined_counts: pa.Table) -> pa.Table:
        shard_events = shard["event"].to_numpy()
        local_counts = pa.table(
            {
                "predictor": np.full(len(shard_events), _LONGEST_CONTEXT_INDEX),
                "context": shard_events & ~0xFF,
                "byte": shard_events & 0xFF,
                "n": shard["n"],
            }
        )
        return func(
            shard,
            pa.concat_tables(
                [
                    joined_counts.select(local_counts.column_names).cast(
                        local_counts.schema
                    ),
                    local_counts,
                ]
            ),
        )

    shard_id = pmod(
        xxhash64(shiftright("event", 8)), lit(events.count() // SHARD_EVENTS + 1)
    )
    truncated_contexts = events.select(
        shard_id.alias("shard"), _truncated_event().bitwiseAND(~0xFF).alias("event")
    ).distinct()
    context_keys = truncated_contexts.select(
        "shard", _explode_shorter_contexts()
    ).distinct()
    counts_by_shard = context_keys.join(
        counts.filter(col("predictor") < _LONGEST_CONTEXT_INDEX),
        ["predictor", "context"],
    ).groupBy("shard")
    return (
        events.withColumn("shard", shard_id)
        .groupBy("shard")
        .cogroup(counts_by_shard)
        .applyInArrow(apply_with_local_counts, schema)
    )


def _unpack_event_bits(events: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the eight bits of each event's byte and, for each bit, the prefix of preceding bits with a leading 1."""
    with_leading_one = (events & 0xFF).astype(np.int32) | 0x100
    shifts = np.arange(7, -1, -1, dtype=np.int32)[:, None]
    return (with_leading_one >> shifts & 1).astype(bool), with_leading_one >> (
        shifts + 1
    )


def _bit_counts(events: np.ndarray, counts: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Return a table with one slot per distinct (predictor, context, byte), and the slot index per predictor and event.

    Each slot holds the counts of zeros and ones at each bit position of the byte. Bytes that share a bit prefix are
    contiguous when sorted, so both counts are differences of prefix sums.
    """
    predictors = counts["predictor"].to_numpy()
    n = counts["n"].to_numpy()
    keys = (counts["context"].to_numpy() | counts["byte"].to_numpy()).view(np.uint64)
    tables, slots = [], []
    for predictor, mask in enumerate(CONTEXT_MASKS):
        rows = np.flatnonzero(predictors == predictor)
        rows = rows[np.argsort(keys[rows])]
        sorted_keys = keys[rows]
        prefix_sums = sizes_to_offsets(n[rows])
        query_keys, inverse = np.unique(events & (mask | 0xFF), return_inverse=True)
        low = prefix_sums[np.searchsorted(sorted_keys, query_keys & mask)]
        high = prefix_sums[np.searchsorted(sorted_keys, query_keys | 0xFF, "right")]
        table = np.empty((len(query_keys), 8), np.complex64)
        for bit_index, shift in enumerate(range(7, -1, -1)):
            middle = prefix_sums[
                np.searchsorted(sorted_keys, (query_keys >> shift | 1) << shift)
            ]
            table.real[:, bit_index], table.imag[:, bit_index] = (
                middle - low,
                high - middle,
            )
            is_one = (query_keys >> shift & 1).astype(bool)
            low = np.where(is_one, middle, low)
            high = np.where(is_one, high, middle)
        slots.append(inverse + sum(map(len, tables)))
        tables.append(table)
    return np.concatenate(tables), np.stack(slots)


def _counts(tables: np.ndarray, slots: np.ndarray) -> np.ndarray:
    """Gather the slots' counts as complex numbers (zeros real, ones imaginary), indexed by predictor, bit and event."""
    return np.ascontiguousarray(tables.take(slots, axis=0).swapaxes(1, 2))


def _bits_to_counts(bits: np.ndarray) -> np.ndarray:
    return np.where(bits, 1j, 1).astype(np.complex64)


def _build_mixer_inputs(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the mixer inputs (each predictor's raw and confidence-weighted logits, plus a bias) and the gate indices."""
    zeros = counts.real + np.float32(0.1)
    ones = counts.imag + np.float32(0.1)
    totals = zeros + ones
    logits = np.log(ones / zeros)
    inputs = np.concatenate(
        [logits, logits * (totals / (totals + np.float32(8))), np.ones_like(logits[:1])]
    )
    return inputs, (totals > 0.5).sum(axis=0) * 8 + np.arange(8)[:, None]


def _mix(inputs: np.ndarray, gates: np.ndarray, mixer: Mixer) -> np.ndarray:
    return np.clip(
        (mixer.weights.take(gates, axis=1) * inputs).sum(axis=0),
        -_MAX_LOGIT,
        _MAX_LOGIT - np.float32(1e-3),
    )


def _apply_probability_map(
    logits: np.ndarray, prefixes: np.ndarray, mixer: Mixer
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the refined logits, the index of the lower correction bin, and the upper bin's interpolation weight."""
    floor = np.floor(logits)
    bins = prefixes * (2 * _MAX_LOGIT + 1) + floor.astype(np.int32) + _MAX_LOGIT
    upper_weight = logits - floor
    return (
        logits
        + (1 - upper_weight) * mixer.corrections.take(bins)
        + upper_weight * mixer.corrections.take(bins + 1),
        bins,
        upper_weight,
    )


def _init_mixer() -> Mixer:
    weights = np.zeros((_NUM_INPUTS, _NUM_GATES), np.float32)
    weights[: len(CONTEXT_MASKS)] = 1 / len(CONTEXT_MASKS)
    return Mixer(weights, np.zeros(256 * (2 * _MAX_LOGIT + 1), np.float32))


def _train_shard(
    shard: pa.Table, context_counts: pa.Table, mean_count: float
) -> pa.Table:
    """Run one epoch of AdaGrad. Frequent events are repeated, with their count split across the repeats as weights."""
    events = shard["event"].to_numpy().view(np.uint64)
    counts = shard["n"].to_numpy()
    tables, slots = _bit_counts(events, context_counts)
    repeats = np.ceil(np.sqrt(counts / mean_count)).astype(np.int64)
    order = np.argsort(events)
    shuffled_indices = np.random.default_rng(0).permutation(
        np.repeat(order, repeats[order])
    )
    mixer = _init_mixer()
    parameters = np.concatenate([mixer.weights.ravel(), mixer.corrections])
    mixer = Mixer(
        parameters[: mixer.weights.size].reshape(_NUM_INPUTS, _NUM_GATES),
        parameters[mixer.weights.size :],
    )
    grad_sq_sum = np.ones(len(parameters))
    for start in range(0, len(shuffled_indices), _STEP_EVENTS):
        batch = shuffled_indices[start : start + _STEP_EVENTS]
        bits, prefixes = _unpack_event_bits(events[batch])
        inputs, gates = _build_mixer_inputs(
            _counts(tables, slots[:, batch]) - _bits_to_counts(bits)
        )
        mixed_logits = _mix(inputs, gates, mixer)
        refined_logits, bins, upper_weight = _apply_probability_map(
            mixed_logits, prefixes, mixer
        )
        sample_weight = counts[batch] / repeats[batch] / mean_count
        mixed_error, refined_error = (
            sample_weight * (bits - 1 / (1 + np.exp(-logits)))
            for logits in (mixed_logits, refined_logits)
        )
        param_indices = [
            gates + np.arange(_NUM_INPUTS)[:, None, None] * _NUM_GATES,
            mixer.weights.size + np.stack([bins, bins + 1]),
        ]
        grad_terms = [
            inputs * mixed_error,
            np.stack([1 - upper_weight, upper_weight]) * refined_error,
        ]
        gradient = np.bincount(
            np.concatenate(param_indices).ravel(),
            np.concatenate(grad_terms).ravel(),
            len(parameters),
        )
        grad_sq_sum += gradient**2
        parameters += LEARNING_RATE * gradient / np.sqrt(grad_sq_sum)
    return pa.table(
        {
            "place": np.arange(len(parameters), dtype=np.int32),
            "value": parameters.astype(np.float64),
        }
    )


def _count_events(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    buffer = []
    for chunk in split_batches(batches):
        for kind, split in enumerate(_split_train_held_out(chunk)):
            events, counts = np.unique(
                extract_events(split["text"])[0], return_counts=True
            )
            counts_by_split = np.zeros((len(events), len(COST_COLUMNS)), np.int64)
            counts_by_split[:, kind] = counts
            buffer.append((events, counts_by_split))
        if sum(len(events) for events, _ in buffer[1:]) > _GATHER_EVENTS:
            buffer = [_merge_event_counts(buffer)]
            if len(buffer[0][0]) > _GATHER_EVENTS:
                yield _build_event_batch(*buffer.pop())
    if buffer:
        yield _build_event_batch(*_merge_event_counts(buffer))


def _split_train_held_out(texts: pa.RecordBatch) -> list[pa.RecordBatch]:
    """Split a batch into training texts and held-out texts, in that order."""
    return [texts.filter(pc.invert(texts["held_out"])), texts.filter(texts["held_out"])]


def _merge_event_counts(
    partial_counts: list[tuple[np.ndarray, np.ndarray]],
) -> tuple[np.ndarray, np.ndarray]:
    events, counts = (
        np.concatenate(parts) for parts in zip(*partial_counts, strict=True)
    )
    order = np.argsort(events, kind="stable")
    events = events[order]
    starts = np.flatnonzero(np.concatenate([[True], events[1:] != events[:-1]]))
    return events[starts], np.add.reduceat(counts.take(order, axis=0), starts)


def _build_event_batch(events: np.ndarray, counts: np.ndarray) -> pa.RecordBatch:
    return pa.record_batch(
        {"event": events.view(np.int64), "n": counts[:, 0], "n_held_out": counts[:, 1]}
    )


def _broadcast_common_costs(costs: DataFrame, limit: int) -> Broadcast:
    """Broadcast an `_EventCostTable` of the most frequent events, up to ``limit``."""
    common = select_most_frequent(costs, limit).toArrow().sort_by([("n", "descending")])
    costs_by_split = np.column_stack([common[name].to_numpy() for name in COST_COLUMNS])
    return costs.sparkSession.sparkContext.broadcast(
        _EventCostTable(common["event"].to_numpy().view(np.uint64), costs_by_split)
    )


def _join_event_costs(scored: DataFrame, events: str, costs: DataFrame) -> GroupedData:
    """Explode the ``events`` array column with its index ``pos``, join each event's ``cost``, and group by ``row``."""
    exploded = scored.select(
        "row", "held_out", posexplode(events).alias("pos", "event")
    )
    cost = when(col("held_out"), col(COST_COLUMNS[1])).otherwise(col(COST_COLUMNS[0]))
    return exploded.join(costs, "event").withColumn("cost", cost).groupBy("row")


class _EventCostTable:
    """A linear-probing hash table that maps events to their `COST_COLUMNS`.

    The load factor is at most 0.5 and earlier events take priority on collisions, so most lookups need a single probe.
    """

    def __init__(self, events: np.ndarray, costs: np.ndarray) -> None:
        self._bits = len(events).bit_length() + 1
        self._slots = np.zeros(
            1 << self._bits,
            [("event", np.uint64), ("costs", np.float32, len(COST_COLUMNS))],
        )
        keys = self._slots["event"]
        keys[:] = _EMPTY_SLOT
        rows = np.arange(len(events))
        buckets = self._places(events)
        while len(rows):
            insertable = np.flatnonzero(keys[buckets] == _EMPTY_SLOT)
            first = insertable[np.unique(buckets[insertable], return_index=True)[1]]
            keys[buckets[first]], self._slots["costs"][buckets[first]] = (
                events[rows[first]],
                costs[rows[first]],
            )
            rows = np.delete(rows, first)
            buckets = (np.delete(buckets, first) + 1) % len(keys)

    def of(self, events: np.ndarray, kind: int) -> np.ndarray:
        """Look up each event's cost for ``COST_COLUMNS[kind]``, returning 0 for events that are not in the table."""
        buckets = self._places(events)
        slots = self._slots.take(buckets)
        costs = slots["costs"][:, kind].copy()
        rows = np.flatnonzero(slots["event"] != events)
        rows = rows[slots["event"][rows] != _EMPTY_SLOT]
        while len(rows):
            buckets[rows] += 1
            slots = self._slots.take(buckets[rows], mode="wrap")
            costs[rows] = slots["costs"][:, kind]
            rows = rows[
                (slots["event"] != events[rows]) & (slots["event"] != _EMPTY_SLOT)
            ]
        return costs

    def _places(self, events: np.ndarray) -> np.ndarray:
        return (events * np.uint64(0x9E3779B97F4A7C15) >> 64 - self._bits).view(
            np.int64
        )


def _score_batches(
    batches: Iterator[pa.RecordBatch], costs: Broadcast, common: Broadcast
) -> Iterator[pa.RecordBatch]:
    for chunk in split_batches(batches, _TALLY_BYTES):
        splits = _split_train_held_out(chunk)
        results = [
            _score_texts(batch["text"], costs.value, kind)
            for kind, split in enumerate(splits)
            for batch in split_batches([split], _CHUNK_BYTES)
        ]
        score_columns = {
            name: pa.concat_arrays([result[name] for result in results])
            for name in results[0]
        }
        chunk = pa.concat_batches(splits)
        yield pa.record_batch(
            {
                "doc_id": chunk["doc_id"],
                "held_out": chunk["held_out"],
                **score_columns,
                **compute_partial_scores(chunk["text"], common),
            }
        )


def _score_texts(
    texts: pa.Array, cost_table: _EventCostTable, kind: int
) -> dict[str, pa.Array]:
    """Return each text's total ``bits`` for common events and its match model predictions.

    Rare events are listed separately and have a cost of 0 until their costs are joined.
    """
    events, offsets = extract_events(texts)
    costs = cost_table.of(events, kind)
    predictions = match_model.predict_matches(events.astype(np.uint8), offsets)
    rare_indices = np.flatnonzero(costs == 0)
    is_rare_prediction = costs[predictions.source] == 0

    def group_by_text(values: np.ndarray, positions: np.ndarray) -> pa.ListArray:
        return to_list_array(values, np.searchsorted(positions, offsets))

    return {
        "bits": pa.array(sum_segments(costs, offsets)),
        "n_bytes": pa.array(np.diff(offsets)),
        "rare_events": group_by_text(events[rare_indices].view(np.int64), rare_indices),
        "outcomes": group_by_text(predictions.outcome, predictions.at),
        "guess_costs": group_by_text(costs[predictions.source], predictions.at),
        "rare_guesses": group_by_text(
            events[predictions.source[is_rare_prediction]].view(np.int64),
            predictions.at[is_rare_prediction],
        ),
    }


def _compute_bits_saved(
    outcomes: pa.Array, guess_costs: pa.Array, rare_costs: pa.Array
) -> pa.Array:
    bits_saved = [np.empty(0)]
    for chunk in slice_by_size(np.diff(get_list_offsets(outcomes)), _CHUNK_BYTES):
        costs = guess_costs[chunk].flatten().to_numpy().copy()
        costs[costs == 0] = rare_costs[chunk].flatten().to_numpy()
        bits_saved.append(
            match_model.compute_bits_saved(
                outcomes[chunk].flatten().to_numpy(),
                costs,
                get_list_offsets(outcomes[chunk]),
            )
        )
    return pa.array(np.concatenate(bits_saved))
