"""Adaptive match model that lowers the language model's coding cost for content repeated within a text.

When the previous twelve bytes occurred earlier in the same text, the model predicts the byte that followed their most
recent occurrence. Whether that prediction is correct is modelled as an extra bit, whose log odds are the corpus log
odds of the predicted byte plus a weight. A gate selects the weight by the current run length of correct predictions.
Each weight starts at 0 in every text and is updated after each prediction to the log ratio of observed to expected odds.

The weights depend only on prefix sums, so a batch of texts is vectorized without a per-byte loop.
"""

import math
from typing import NamedTuple

import numpy as np

from towerlake.llm.batches import sizes_to_offsets, offsets_to_segment_ids, sum_segments

CONTEXT_BYTES = 12
# Minimum run length of correct predictions for each gate after the first.
GATE_RUN_LENGTHS = (1, 2, 4, 8, 16, 32)
# Pseudocount added to the observed and expected counts of both outcomes.
PRIOR = 2.0
# Probabilities and savings are quantized to this unit so their sums do not depend on how texts are batched.
_COST_UNIT = 2.0**-24


class MatchPredictions(NamedTuple):
    """Each prediction's position (``at``), ``source`` byte position and ``outcome`` (2 * gate + is_correct)."""

    at: np.ndarray
    source: np.ndarray
    outcome: np.ndarray


def predict_matches(data: np.ndarray, offsets: np.ndarray) -> MatchPredictions:
    """Return predictions in position order for concatenated texts, each terminated by a byte that no text contains."""
    positions, sources = _repeats(data)
    in_same_text = (
        sources - CONTEXT_BYTES
        >= offsets[np.searchsorted(offsets, positions, "right") - 1]
    )
    order = np.flatnonzero(in_same_text)[np.argsort(positions[in_same_text])]
    positions = positions[order]
    sources = sources[order]

    is_correct = data[positions] == data[sources]
    indices = np.arange(len(positions))
    continues_run = np.zeros(len(positions), bool)
    continues_run[1:] = is_correct[:-1] & (np.diff(positions) == 1)
    gates = np.searchsorted(
        GATE_RUN_LENGTHS,
        indices - np.maximum.accumulate(indices * ~continues_run),
        "right",
    )
    return MatchPredictions(
        positions, sources, (2 * gates + is_correct).astype(np.int8)
    )


def compute_bits_saved(
    outcomes: np.ndarray, costs: np.ndarray, offsets: np.ndarray
) -> np.ndarray:
    """Return the bits saved per text, given the corpus model's cost in bits for each predicted byte."""
    groups = offsets_to_segment_ids(offsets) * (len(GATE_RUN_LENGTHS) + 1) + (
        outcomes >> 1
    )
    order = np.argsort(groups, kind="stable")
    group_starts = np.searchsorted(groups[order], groups[order])

    def exclusive_prefix_sum(values: np.ndarray) -> np.ndarray:
        totals = sizes_to_offsets(values[order])
        sums = np.empty(len(values))
        sums[order] = totals[:-1] - totals[group_starts]
        return sums

    is_correct = outcomes & 1
    probabilities = np.exp2(-costs.astype(np.float64))
    trials = exclusive_prefix_sum(np.ones_like(outcomes))
    hits = exclusive_prefix_sum(is_correct)
    expected = (
        exclusive_prefix_sum(np.rint(probabilities / _COST_UNIT).astype(np.int64))
        * _COST_UNIT
    )
    weights = np.log(
        (hits + PRIOR)
        / (expected + PRIOR)
        * (trials - expected + PRIOR)
        / (trials - hits + PRIOR)
    )
    bits_saved = (
        weights * is_correct - np.log1p(probabilities * np.expm1(weights))
    ) / math.log(2)
    return sum_segments(np.floor(bits_saved / _COST_UNIT), offsets) * _COST_UNIT


def _repeats(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pair each position that has a repeated context with its previous occurrence by sorting context hashes."""
    count = len(data) - CONTEXT_BYTES
    if count < 2:
        return np.empty(0, np.int64), np.empty(0, np.int64)
    head, tail = (
        np.ndarray(count, "<u8", data, offset, strides=1)
        for offset in (0, CONTEXT_BYTES - 8)
    )
    position_mask = np.uint64((1 << count.bit_length()) - 1)
    keys = head * np.uint64(0x9E3779B97F4A7C15)
    keys ^= keys >> 32
    keys += tail
    keys *= np.uint64(0xBF58476D1CE4E5B9)
    keys &= ~position_mask
    keys |= np.arange(count, dtype=np.uint64)
    keys.sort()
    pairs = np.flatnonzero(keys[1:] ^ keys[:-1] <= position_mask)
    later, earlier = (
        (keys[pairs + step] & position_mask).view(np.int64) for step in (1, 0)
    )
    is_equal = (head[later] == head[earlier]) & (tail[later] == tail[earlier])
    return later[is_equal] + CONTEXT_BYTES, earlier[is_equal] + CONTEXT_BYTES
