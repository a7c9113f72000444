"""Build word shingle sets for a batch of texts, represented as sorted 64-bit hashes."""

from itertools import pairwise

import numpy as np
from xxhash import xxh3_64_intdigest

from towerlake.llm.batches import (
    TokenizedTexts,
    sizes_to_offsets,
    offsets_to_segment_ids,
    concat_ranges,
    splitmix64,
)


def build_shingle_sets(
    words: TokenizedTexts, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted, distinct shingle hashes as a flat array, along with per-text offsets.

    A text with fewer than ``width`` words produces one shingle, and a text with no words produces none.
    """
    vocabulary = words.vocabulary.to_numpy(zero_copy_only=False)
    word_hashes = np.fromiter(
        map(xxh3_64_intdigest, map(str.encode, vocabulary)), np.uint64, len(vocabulary)
    )
    lengths = np.diff(words.bounds)
    # Zero-pad each text so that shingles do not cross text boundaries.
    padded = np.zeros(len(words.codes) + (len(lengths) + 1) * (width - 1), np.uint64)
    padded[
        np.arange(len(words.codes)) + offsets_to_segment_ids(words.bounds) * (width - 1)
    ] = word_hashes[words.codes]
    window_hashes = padded[: len(padded) - width + 1]
    for step in range(1, width):
        window_hashes = (
            splitmix64(window_hashes) + padded[step : step + len(window_hashes)]
        )
    shingle_counts = np.maximum(lengths - width + 1, lengths > 0)
    shingles = window_hashes[
        concat_ranges(
            words.bounds[:-1] + np.arange(len(lengths)) * (width - 1), shingle_counts
        )
    ].view(np.int64)

    offsets = sizes_to_offsets(shingle_counts)
    for start, stop in pairwise(offsets.tolist()):
        shingles[start:stop].sort()
    is_first = np.ones(len(shingles) + 1, bool)
    is_first[1:-1] = shingles[1:] != shingles[:-1]
    is_first[offsets] = True
    return shingles[is_first[:-1]], sizes_to_offsets(is_first[:-1])[offsets]
