"""Tokenizers with a known token-to-bytes mapping: byte-level BPE files and SentencePiece models."""

import json
import os
import re
from collections.abc import Callable, Iterable, Iterator
from itertools import chain
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from towerlake.llm.batches import (
    sizes_to_offsets,
    concat_segments,
    get_list_offsets,
    to_list_array,
    concat_ranges,
    sum_segments,
)
from towerlake.llm.pieces import PieceEncoder, read_tokenizer_definition

_SPACE_MARKER = "▁"
# Bytes that map to themselves in a byte-level vocabulary. The rest map to U+0100 and up, in order.
_VISIBLE_BYTES = (*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100))
_PIECES_PER_CALL = 5_000
# Sentinel that marks a piece whose tokens do not round-trip to its original bytes.
_UNMAPPED_TOKEN_ID = np.iinfo(np.int32).max


class TokenBatch(NamedTuple):
    """Flattened token ``ids``, with per-text offsets in ``bounds`` and each token's end byte offset in ``ends``."""

    ids: np.ndarray
    bounds: np.ndarray
    ends: np.ndarray


class ByteTokenizer:
    """Encodes space-prefixed pieces of text, treating special token strings as plain text."""

    def __init__(
        self,
        encode_fn: Callable[[list[str]], list[list[int]]],
        token_bytes: list[bytes],
    ) -> None:
        self._encode = encode_fn
        self._bytes = pa.array(token_bytes, pa.large_binary())
        self.lengths = pc.binary_length(self._bytes).to_numpy().astype(np.int32)

    def encode(self, pieces: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the flattened token ids, per-piece offsets, and a mask of the pieces that round-trip exactly."""
        sequences = self._encode(pieces)
        ids = np.fromiter(chain.from_iterable(sequences), np.int32)
        offsets = sizes_to_offsets(list(map(len, sequences)))
        is_lossless = pc.equal(
            concat_segments(self._bytes.take(ids), offsets),
            pa.array(pieces, pa.large_binary()),
        )
        return ids, offsets, is_lossless.to_numpy(zero_copy_only=False)


class TokenizerPair:
    """Prepends a space to each text and encodes it with two tokenizers. B's ids are negative in their shared cache."""

    def __init__(self, a: ByteTokenizer, b: ByteTokenizer) -> None:
        self._a, self._b = a, b
        self._encoder = PieceEncoder(self._encode_pieces)
        self.vocabulary_size = max(len(a.lengths), len(b.lengths))

    def encode(
        self, texts: pa.Array, row_slices: Iterable[slice]
    ) -> Iterator[tuple[TokenBatch, TokenBatch]]:
        """Yield A's and B's tokens for each slice of texts. Texts that are empty or fail to round-trip have none."""
        combined = self._encoder.encode(pc.binary_replace_slice(texts, 0, 0, " "))
        for row_slice in row_slices:
            ids = combined[row_slice].flatten().to_numpy()
            offsets = get_list_offsets(combined[row_slice])
            is_valid = (
                pc.binary_length(texts[row_slice]).to_numpy() > 0
            ) & ~sum_segments(ids == _UNMAPPED_TOKEN_ID, offsets, bool)
            token_mask = np.repeat(is_valid, np.diff(offsets))
            yield _select_tokens(ids, token_mask, offsets, self._a), _select_tokens(
                ~ids, token_mask, offsets, self._b
            )

    def _encode_pieces(self, pieces: list[str]) -> pa.ListArray:
        arrays = [pa.array([], pa.list_(pa.int32()))]
        for start in range(0, len(pieces), _PIECES_PER_CALL):
            batch = pieces[start : start + _PIECES_PER_CALL]
            (a_ids, a_offsets, a_lossless), (b_ids, b_offsets, b_lossless) = (
                self._a.encode(batch),
                self._b.encode(batch),
            )
            offsets = (
                a_offsets + b_offsets + sizes_to_offsets(~(a_lossless & b_lossless))
            )
            combined = np.full(offsets[-1], _UNMAPPED_TOKEN_ID, np.int32)
            combined[concat_ranges(offsets[:-1], np.diff(a_offsets))] = a_ids
            combined[
                concat_ranges(offsets[:-1] + np.diff(a_offsets), np.diff(b_offsets))
            ] = ~b_ids
            arrays.append(to_list_array(combined, offsets))
        return pa.concat_arrays(arrays)


def broadcast_tokenizer_pair(
    spark: SparkSession, path_a: str, path_b: str
) -> Broadcast:
    """Broadcast two tokenizers for `load`. ``.json`` paths are ``tokenizers`` files; others are SentencePiece models.

    Raises:
        ValueError: If tokens cannot be mapped to bytes, or a token can span the space after a word.
    """
    return spark.sparkContext.broadcast({"sources": [_read(path_a), _read(path_b)]})


def load(shared: Broadcast) -> TokenizerPair:
    """Return the broadcast tokenizer pair, building it once per worker and caching it in the broadcast value."""
    cache = shared.value
    if "built" not in cache:
        tokenizers = (
            (
                _build_byte_level_tokenizer(source)
                if isinstance(source, str)
                else _build_sentencepiece_tokenizer(source)
            )
            for source in cache["sources"]
        )
        cache["built"] = TokenizerPair(*tokenizers)
    return cache["built"]


def _read(path: str) -> str | bytes:
    if path.endswith(".json"):
        definition = read_tokenizer_definition(path)
        if (definition["decoder"] or {}).get("type") != "ByteLevel" or definition[
            "model"
        ].get("end_of_word_suffix"):
            raise ValueError(f"{path} is no byte-level tokenizer")
        return json.dumps(definition)
    model = Path(path).read_bytes()
    processor = SentencePieceProcessor(model_proto=model)
    spans_words = any(
        re.search(f"[^{_SPACE_MARKER}]{_SPACE_MARKER}", piece)
        for piece in _get_vocab_pieces(processor)
    )
    if (
        spans_words
        or "".join(processor.encode(" a", out_type=str)) != f"{_SPACE_MARKER * 2}a"
    ):
        raise ValueError(
            f"{path} must add a space, keep all others and split its input at them"
        )
    return model


def _select_tokens(
    ids: np.ndarray,
    token_mask: np.ndarray,
    offsets: np.ndarray,
    tokenizer: ByteTokenizer,
) -> TokenBatch:
    """Build a `TokenBatch` from the non-negative ids selected by the mask."""
    indices = np.flatnonzero(token_mask & (ids >= 0))
    return TokenBatch(
        ids[indices],
        np.searchsorted(indices, offsets),
        np.cumsum(tokenizer.lengths[ids[indices]], dtype=np.int32),
    )


def _build_byte_level_tokenizer(definition: str) -> ByteTokenizer:
    # Each task has one core, and every extra thread would hold additional memory.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.encode_special_tokens = True
    remapped_bytes = (byte for byte in range(256) if byte not in _VISIBLE_BYTES)
    codepoint_to_byte = {
        0x100 + index: byte for index, byte in enumerate(remapped_bytes)
    }
    tokens = (
        tokenizer.id_to_token(token_id) or ""
        for token_id in range(max(tokenizer.get_vocab().values()) + 1)
    )

    def encode(pieces: list[str]) -> list[list[int]]:
        return [
            encoding.ids
            for encoding in tokenizer.encode_batch_fast(
                pieces, add_special_tokens=False
            )
        ]

    return ByteTokenizer(
        encode,
        [
            token.translate(codepoint_to_byte).encode("latin-1", "replace")
            for token in tokens
        ],
    )


def _build_sentencepiece_tokenizer(model: bytes) -> ByteTokenizer:
    processor = SentencePieceProcessor(model_proto=model)
    space_ids = [processor.piece_to_id(_SPACE_MARKER)]

    def encode(pieces: list[str]) -> list[list[int]]:
        # The model restores the stripped leading space, unless the rest of the piece is empty.
        return [
            ids or space_ids
            for ids in processor.encode([piece[1:] for piece in pieces], num_threads=1)
        ]

    def token_to_bytes(token_id: int, piece: str) -> bytes:
        return (
            bytes.fromhex(piece[3:5])
            if processor.is_byte(token_id)
            else piece.replace(_SPACE_MARKER, " ").encode()
        )

    return ByteTokenizer(
        encode,
        [token_to_bytes(*entry) for entry in enumerate(_get_vocab_pieces(processor))],
    )


def _get_vocab_pieces(processor: SentencePieceProcessor) -> list[str]:
    return processor.id_to_piece(list(range(len(processor))))
