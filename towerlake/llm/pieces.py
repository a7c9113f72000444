"""Batch tokenization that splits texts into pieces, deduplicates them and caches their token IDs.

Texts are split before each space that follows a visible character. Word-level and byte-level tokens never span these
boundaries, so a text's IDs are the concatenated IDs of its pieces, and only uncached pieces need tokenizing.
If `uses_byte_level_regex` is true, texts can also be split at punctuation and line feeds to improve the cache hit rate.
"""

import json
import os
from collections.abc import Callable
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from towerlake.llm.batches import get_list_offsets, to_list_array, to_utf8_buffer

# Per-worker cache size for pieces and their IDs. Once it is full, uncached pieces are tokenized once per chunk.
MEMORY_BYTES = 20 << 20
_SPACE, _LINE_FEED = 0x20, 0x0A
_PUNCTUATION = ".,:;!?"
# In UTF-8, every non-ASCII whitespace character has one of these as its second-to-last byte.
_UNICODE_SPACE_PREFIX_BYTES = (0x80, 0x81, 0x9A, 0xC2)
_PROBE_PIECES = ("It's", " 12,5", "  \n km", " É.", "\u00a0 x ")


class PieceEncoder:
    """Encodes texts as token IDs, caching the results of a function that encodes a list of pieces."""

    def __init__(
        self,
        encode_pieces: Callable[[list[str]], pa.ListArray],
        cache_bytes: int | None = None,
        split_on_punctuation: bool = False,
    ) -> None:
        self._encode_pieces = encode_pieces
        self._at_marks = split_on_punctuation
        self._memory_bytes = MEMORY_BYTES if cache_bytes is None else cache_bytes
        self._pieces = pa.array([], pa.large_string())
        self._ids = pa.array([], pa.list_(pa.int32()))

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token IDs of each text."""
        pieces, text_offsets = split_pieces(texts, self._at_marks)
        dict_encoded = pieces.dictionary_encode()
        ids = self._ids_of(dict_encoded.dictionary).take(dict_encoded.indices)
        return to_list_array(ids.flatten(), get_list_offsets(ids)[text_offsets])

    def _ids_of(self, distinct_pieces: pa.Array) -> pa.ListArray:
        positions = (
            pc.index_in(self._pieces, value_set=distinct_pieces)
            .fill_null(-1)
            .to_numpy()
        )
        cache_hits = np.flatnonzero(positions >= 0)
        is_new = np.ones(len(distinct_pieces), bool)
        is_new[positions[cache_hits]] = False
        new_pieces = distinct_pieces.filter(is_new)
        new_ids = self._encode_pieces(
            new_pieces.to_numpy(zero_copy_only=False).tolist()
        )
        ids = pa.concat_arrays([self._ids.take(cache_hits), new_ids])
        if self._pieces.nbytes + self._ids.nbytes < self._memory_bytes:
            self._pieces, self._ids = pa.concat_arrays(
                [self._pieces, new_pieces]
            ), pa.concat_arrays([self._ids, new_ids])
        return ids.take(
            np.argsort(np.concatenate([positions[cache_hits], np.flatnonzero(is_new)]))
        )


def split_pieces(
    texts: pa.Array, split_on_punctuation: bool = False
) -> tuple[pa.Array, np.ndarray]:
    """Split the texts and return a flat array of pieces with each text's offsets into it."""
    data, text_offsets = to_utf8_buffer(texts)
    spaces = np.flatnonzero(data[1:] == _SPACE) + 1
    prev_bytes = data[spaces - 1]
    maybe_whitespace = (prev_bytes <= _SPACE) | (
        (prev_bytes >= 0x80) & np.isin(data[spaces - 2], _UNICODE_SPACE_PREFIX_BYTES)
    )
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[spaces[~maybe_whitespace]] = is_boundary[text_offsets] = True
    if split_on_punctuation:
        is_boundary[_find_punctuation_boundaries(data)] = True
    piece_offsets = np.flatnonzero(is_boundary)
    pieces = pa.LargeStringArray.from_buffers(
        len(piece_offsets) - 1, pa.py_buffer(piece_offsets), pa.py_buffer(data)
    )
    return pieces, np.searchsorted(piece_offsets, text_offsets)


def uses_byte_level_regex(definition: dict) -> bool:
    """Return whether a tokenizer applies the standard byte-level regex to raw text, making punctuation splits safe."""
    pre_tokenizer = definition["pre_tokenizer"] or {}
    return (
        definition["normalizer"] is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and all(
            set(token["content"]).isdisjoint(f"{_PUNCTUATION}\n")
            for token in definition["added_tokens"]
        )
    )


def _find_punctuation_boundaries(data: np.ndarray) -> np.ndarray:
    """Return offsets between an ASCII letter and punctuation, and on both sides of a line feed between visible ASCII."""
    punctuation = (
        np.concatenate(
            [np.flatnonzero(data[1:] == byte) for byte in _PUNCTUATION.encode()]
        )
        + 1
    )
    line_feeds = np.flatnonzero(data[1:-1] == _LINE_FEED) + 1
    prev_lower = data[punctuation - 1] | 0x20
    adjacent_bytes = np.stack([data[line_feeds - 1], data[line_feeds + 1]])
    line_feeds = line_feeds[
        ((adjacent_bytes > _SPACE) & (adjacent_bytes < 0x7F)).all(axis=0)
    ]
    return np.concatenate(
        [
            punctuation[(prev_lower >= ord("a")) & (prev_lower <= ord("z"))],
            line_feeds,
            line_feeds + 1,
        ]
    )


def tokenizer_path(name: str) -> str:
    """Return the path of a file in the directory set by the ``TOKENIZER_DIR`` environment variable."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def read_tokenizer_definition(path: str) -> dict:
    """Load a ``tokenizers`` JSON file with truncation and padding disabled.

    Raises:
        ValueError: If the tokenizer's tokens can span piece boundaries.
    """
    definition = json.loads(Path(path).read_text(encoding="utf-8")) | {
        "truncation": None,
        "padding": None,
    }
    tokenizer = Tokenizer.from_str(json.dumps(definition))
    text_ids, *piece_ids = (
        tokenizer.encode(text, add_special_tokens=False).ids
        for text in ("".join(_PROBE_PIECES), *_PROBE_PIECES)
    )
    has_spanning_tokens = any(
        " " in token["content"] or token["lstrip"] or token["rstrip"]
        for token in definition["added_tokens"]
    )
    if has_spanning_tokens or text_ids != [
        token_id for ids in piece_ids for token_id in ids
    ]:
        raise ValueError(f"{path} does not split its input at spaces")
    return definition


def broadcast_tokenizer(spark: SparkSession, definition: dict) -> Broadcast:
    """Broadcast a tokenizer definition for `get_cached_tokenizer`. The payload is about the size of its JSON file."""
    return spark.sparkContext.broadcast({"json": json.dumps(definition)})


def get_cached_tokenizer(shared: Broadcast, factory: Callable):
    """Build a tokenizer from its JSON with ``factory``, caching it across tasks in the worker's broadcast value."""
    cache = shared.value
    if factory.__name__ not in cache:
        cache[factory.__name__] = factory(cache["json"])
    return cache[factory.__name__]
