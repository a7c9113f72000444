"""Find overlaps between two tokenizations of the same bytes using merge-path partitioning (Odeh et al., 2012).

Merging the two lists of end offsets traces a path through a grid, one step per offset. A binary search along a diagonal
finds where the path crosses it, which splits the merge into equal-sized segments regardless of skew in text length.
The segments are independent, so the merge is vectorized across them with NumPy.
"""

from typing import NamedTuple

import numpy as np

STEPS_PER_SEGMENT = 64


class TokenOverlaps(NamedTuple):
    """Token ``a[k]`` overlaps token ``b[k]`` within ``group[k]``. Groups are numbered from 0 in byte offset order."""

    a: np.ndarray
    b: np.ndarray
    group: np.ndarray


def find_overlaps(
    a_ends: np.ndarray, b_ends: np.ndarray, steps_per_segment: int = STEPS_PER_SEGMENT
) -> TokenOverlaps:
    """Return all overlaps in order, given two ascending arrays of token end offsets with the same final offset."""
    diagonals = np.arange(0, len(a_ends) + len(b_ends), steps_per_segment)
    a_starts = find_diagonal_splits(a_ends, b_ends, diagonals)
    a, b, is_overlap, is_group_end = _merge_segments(
        a_ends, b_ends, a_starts, diagonals - a_starts, steps_per_segment
    )
    return TokenOverlaps(
        a[is_overlap], b[is_overlap], _assign_group_ids(is_group_end)[is_overlap]
    )


def find_diagonal_splits(
    a_ends: np.ndarray, b_ends: np.ndarray, diagonals: np.ndarray
) -> np.ndarray:
    """For each diagonal d, count how many of the first d merged offsets come from A. A sorts first on ties."""
    low = np.maximum(diagonals - len(b_ends), 0)
    high = np.minimum(diagonals, len(a_ends))
    while (active := np.flatnonzero(low < high)).size:
        middle = (low[active] + high[active]) // 2
        takes_a = a_ends[middle] <= b_ends[diagonals[active] - middle - 1]
        low[active[takes_a]] = middle[takes_a] + 1
        high[active[~takes_a]] = middle[~takes_a]
    return low


def _merge_segments(
    a_ends: np.ndarray, b_ends: np.ndarray, i: np.ndarray, j: np.ndarray, steps: int
) -> list[np.ndarray]:
    """Return (segment, step) arrays of the A and B token indices, whether they overlap, and whether they end together."""
    # The last segment reads into the padding, whose final entry also acts as the end offset before the first token.
    sentinel = np.iinfo(a_ends.dtype).max
    a_ends = np.concatenate([a_ends, np.full(steps, sentinel, a_ends.dtype)])
    b_ends = np.concatenate([b_ends, np.full(1, sentinel, b_ends.dtype)])
    a, b = np.empty((2, steps, len(i)), np.int32)
    is_overlap, is_group_end = np.empty((2, steps, len(i)), bool)
    for step in range(steps):
        a[step], b[step] = i, j
        a_end, b_end = a_ends[i], b_ends[j]
        is_overlap[step] = (b_end != a_ends[i - 1]) & (b_end != sentinel)
        is_group_end[step] = a_end == b_end
        takes_a = a_end <= b_end
        i, j = i + takes_a, j + ~takes_a
    return [np.ascontiguousarray(trace.T) for trace in (a, b, is_overlap, is_group_end)]


def _assign_group_ids(is_group_end: np.ndarray) -> np.ndarray:
    """Return the group ID of each step. A group can span segment boundaries."""
    cumulative_ends = np.cumsum(is_group_end, axis=1, dtype=np.int32)
    group_offsets = (
        np.cumsum(cumulative_ends[:, -1], dtype=np.int32) - cumulative_ends[:, -1]
    )
    return cumulative_ends - is_group_end + group_offsets[:, None]
