"""Byte-pair encoding (BPE) and decoding using an inverted index of pair occurrences.

The distinct words in each chunk of a partition are concatenated into one linked list of symbols. An index maps the
rank of each mergeable pair to all its positions. Merges are applied in ascending rank order, vectorized over all
positions of a rank, and the newly created pairs are added to the index under their own ranks.

The vocabulary is a JSON file from the tokenizers library, whose normalizer and pre-tokenizer split text into words.
Token ids match its ``encode(text, add_special_tokens=False)`` and decoded texts match ``decode(ids, False)``.

No shuffle is needed: every input row produces one output row, including duplicates and rows with a null ``doc_id``. A
null text or id list is treated as empty, texts are never truncated, and other columns are dropped.
"""

import heapq
import json
import re
from collections import defaultdict
from collections.abc import Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, coalesce, col
from tokenizers import Tokenizer, pre_tokenizers

from towerlake.llm.batches import (
    sizes_to_offsets,
    split_batches,
    slice_by_size,
    get_list_offsets,
    to_list_array,
    select_texts,
)
from towerlake.llm.pieces import (
    PieceEncoder,
    get_cached_tokenizer,
    read_tokenizer_definition,
    broadcast_tokenizer,
)

DECODE_BATCH_TOKENS = 1 << 20
# Each added token is represented by one placeholder character from this code point up, above the byte-level alphabet.
_FIRST_ADDED_TOKEN_ID = 0x200
_TOMBSTONE = -1


def encode(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Tokenize each document with the given tokenizer file and return ``doc_id`` and ``token_ids``."""
    shared = _broadcast_tokenizer(docs, tokenizer_path)
    return select_texts(docs).mapInArrow(
        lambda batches: _encode(batches, shared), "doc_id long, token_ids array<int>"
    )


def decode(sequences: DataFrame, tokenizer_path: str) -> DataFrame:
    """Return ``doc_id``, ``token_ids`` and the ``decoded`` text. Null and out-of-vocabulary ids are skipped."""
    shared = _broadcast_tokenizer(sequences, tokenizer_path)
    ids = coalesce(col("token_ids").cast("array<int>"), array().cast("array<int>"))
    return sequences.select(
        col("doc_id").cast("long"), ids.alias("token_ids")
    ).mapInArrow(
        lambda batches: _decode_batches(batches, shared),
        "doc_id long, token_ids array<int>, decoded string",
    )


def encode_and_decode(
    docs: DataFrame, tokenizer_path: str, passthrough_cols: Sequence[str] = ()
) -> DataFrame:
    """Run `encode` and `decode` in one step to avoid a second Python worker per task. Keeps ``passthrough_cols``."""
    shared = _broadcast_tokenizer(docs, tokenizer_path)
    texts_df = select_texts(docs, *passthrough_cols)
    return texts_df.mapInArrow(
        lambda batches: _decode_batches(_encode(batches, shared), shared),
        f"{texts_df.drop('text').schema.toDDL()}, token_ids array<int>, decoded string",
    )


class MergeRules:
    """BPE merge rules as (left id, right id, merged id) tuples, ordered by rank."""

    def __init__(self, rules: list[tuple[int, int, int]]) -> None:
        self._rules = rules
        left, right, _ = np.array(rules, np.int64).reshape(-1, 3).T
        keys = left << 32 | right
        self._ranks = np.append(np.argsort(keys), -1)
        self._keys = np.append(np.sort(keys), np.iinfo(np.int64).max)

    def apply(self, symbols: np.ndarray, word_offsets: np.ndarray) -> pa.ListArray:
        """Apply the merges within each word of ``symbols``, delimited by ``word_offsets``, and return ids per word."""
        end = len(symbols)
        symbols = np.append(symbols, _TOMBSTONE).astype(np.int64)
        next_pos = np.arange(1, end + 2, dtype=np.int32)
        prev_pos = np.arange(-1, end, dtype=np.int32)
        next_pos[word_offsets[1:] - 1] = next_pos[end] = prev_pos[word_offsets] = end
        rank_at = np.full(end + 1, -1, np.int32)
        positions_by_rank: dict[int, list[np.ndarray]] = defaultdict(list)
        rank_heap: list[int] = []

        def index_pairs(positions: np.ndarray) -> None:
            keys = symbols[positions] << 32 | symbols[next_pos[positions]]
            key_indices = np.searchsorted(self._keys, keys)
            rank_at[positions] = ranks = np.where(
                self._keys[key_indices] == keys, self._ranks[key_indices], -1
            )
            order = np.argsort(ranks)
            positions, ranks = positions[order], ranks[order]
            starts = np.flatnonzero(np.diff(ranks, prepend=-1)).tolist()
            for rank, (start, stop) in zip(
                ranks[starts].tolist(), pairwise([*starts, len(ranks)]), strict=True
            ):
                if rank not in positions_by_rank:
                    heapq.heappush(rank_heap, rank)
                positions_by_rank[rank].append(positions[start:stop].copy())

        index_pairs(np.arange(end, dtype=np.int32))
        while rank_heap:
            rank = heapq.heappop(rank_heap)
            left, right, merged = self._rules[rank]
            positions = np.concatenate(positions_by_rank.pop(rank))
            positions = positions[rank_at[positions] == rank]
            if not len(positions):
                continue
            if left == right:
                positions = _drop_overlapping_pairs(np.sort(positions), next_pos)
            right_positions = next_pos[positions]
            symbols[positions], symbols[right_positions], rank_at[right_positions] = (
                merged,
                _TOMBSTONE,
                -1,
            )
            next_pos[positions] = next_pos[right_positions]
            prev_pos[next_pos[right_positions]] = positions
            left_neighbours = prev_pos[positions]
            index_pairs(
                np.concatenate(
                    [positions, left_neighbours[symbols[left_neighbours] != merged]]
                )
            )
        is_live = symbols[:end] != _TOMBSTONE
        return to_list_array(
            symbols[:end][is_live].astype(np.int32),
            sizes_to_offsets(is_live)[word_offsets],
        )


def _drop_overlapping_pairs(positions: np.ndarray, next_pos: np.ndarray) -> np.ndarray:
    """Keep every other pair, starting from the left, in a run of identical symbols such as ``aaaa``."""
    indices = np.arange(len(positions))
    is_run_start = np.concatenate([[True], next_pos[positions[:-1]] != positions[1:]])
    return positions[(indices - np.maximum.accumulate(indices * is_run_start)) % 2 == 0]


class _Encoder:
    def __init__(self, source: str) -> None:
        definition = json.loads(source)
        vocabulary = definition["model"]["vocab"]
        suffix = definition["model"].get("end_of_word_suffix") or ""
        hf_tokenizer = Tokenizer.from_str(source)
        self._normalize = (
            hf_tokenizer.normalizer.normalize_str if hf_tokenizer.normalizer else str
        )
        self._pre_tokenize = hf_tokenizer.pre_tokenizer.pre_tokenize_str
        self._merges = MergeRules(
            [
                (vocabulary[a], vocabulary[b], vocabulary[a + b])
                for a, b in _parse_merges(definition)
            ]
        )

        added_tokens = definition["added_tokens"]
        self._added = {
            token["content"]: chr(_FIRST_ADDED_TOKEN_ID + i)
            for i, token in enumerate(added_tokens)
        }
        longest_first = sorted(self._added, key=len, reverse=True)
        self._split_added = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        ).split
        self._inner, self._final = np.zeros(
            (2, _FIRST_ADDED_TOKEN_ID + len(added_tokens)), np.int32
        )
        for char in pre_tokenizers.ByteLevel.alphabet():
            self._inner[ord(char)], self._final[ord(char)] = (
                vocabulary[char],
                vocabulary[char + suffix],
            )
        self._final[_FIRST_ADDED_TOKEN_ID:] = [token["id"] for token in added_tokens]

    def encode_pieces(self, pieces: list[str]) -> pa.ListArray:
        words, piece_offsets = [], [0]
        for piece in pieces:
            for i, segment in enumerate(self._split_added(piece)):
                if i % 2:
                    words.append(self._added[segment])
                else:
                    words.extend(
                        word for word, _ in self._pre_tokenize(self._normalize(segment))
                    )
            piece_offsets.append(len(words))
        dict_array = pa.array(words, pa.large_string()).dictionary_encode()
        code_points = np.frombuffer(
            "".join(dict_array.dictionary.to_numpy(zero_copy_only=False)).encode(
                "utf-32-le"
            ),
            "<u4",
        )
        word_offsets = sizes_to_offsets(
            pc.utf8_length(dict_array.dictionary).to_numpy()
        )
        symbols = self._inner[code_points]
        symbols[word_offsets[1:] - 1] = self._final[code_points[word_offsets[1:] - 1]]
        ids = self._merges.apply(symbols, word_offsets).take(dict_array.indices)
        return to_list_array(ids.flatten(), get_list_offsets(ids)[piece_offsets])


class _Decoder:
    def __init__(self, source: str) -> None:
        definition = json.loads(source)
        tokens = {
            token_id: token for token, token_id in definition["model"]["vocab"].items()
        }
        added_tokens = {
            token["id"]: token["content"] for token in definition["added_tokens"]
        }
        self._separator = b"" if definition["decoder"] else b" "
        char_to_byte = _build_char_to_byte_map() if definition["decoder"] else None
        bytes_by_id = {
            token_id: (
                bytes(map(char_to_byte.get, token)) if char_to_byte else token.encode()
            )
            for token_id, token in tokens.items()
        }
        bytes_by_id |= {
            token_id: token.encode() for token_id, token in added_tokens.items()
        }
        self._tokens = pa.array(
            [*map(bytes_by_id.get, range(max(bytes_by_id) + 1)), None], pa.binary()
        )

    def decode(self, sequences: pa.ListArray) -> pa.Array:
        ids = sequences.flatten().fill_null(-1).to_numpy()
        unknown_id = len(self._tokens) - 1
        tokens = self._tokens.take(np.minimum(ids.view(np.uint32), unknown_id))
        offsets = get_list_offsets(sequences)
        if tokens.null_count:
            tokens, offsets = (
                tokens.drop_null(),
                sizes_to_offsets(tokens.is_valid().to_numpy(zero_copy_only=False))[
                    offsets
                ],
            )
        joined = pc.binary_join(to_list_array(tokens, offsets), self._separator)
        if self._separator:
            return joined.cast(pa.string())
        return pa.array(
            [text.decode(errors="replace") for text in joined.to_pylist()], pa.string()
        )


def _text_encoder(source: str) -> PieceEncoder:
    """Build an encoder without reference cycles, so a worker frees it as soon as it releases the broadcast."""
    return PieceEncoder(_Encoder(source).encode_pieces)


def _encode(
    batches: Iterator[pa.RecordBatch], shared: Broadcast
) -> Iterator[pa.RecordBatch]:
    for chunk in split_batches(batches):
        ids = get_cached_tokenizer(shared, _text_encoder).encode(chunk["text"])
        yield chunk.drop_columns("text").append_column("token_ids", ids)
        # Arrow's memory pool retains memory from earlier batches unless it is explicitly released.
        pa.default_memory_pool().release_unused()


def _decode_batches(
    batches: Iterator[pa.RecordBatch], shared: Broadcast
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row_slice in slice_by_size(
            np.diff(get_list_offsets(batch["token_ids"])), DECODE_BATCH_TOKENS
        ):
            yield batch[row_slice].append_column(
                "decoded",
                get_cached_tokenizer(shared, _Decoder).decode(
                    batch[row_slice]["token_ids"]
                ),
            )


def _build_char_to_byte_map() -> dict[str, int]:
    """Map the byte-level alphabet to bytes. Printable bytes represent themselves; the rest run in order from U+0100."""
    alphabet = sorted(pre_tokenizers.ByteLevel.alphabet())
    printable = {char: ord(char) for char in alphabet if ord(char) < 256}
    non_printable = sorted(set(range(256)) - set(printable.values()))
    return printable | dict(zip(alphabet[len(printable) :], non_printable, strict=True))


def _parse_merges(definition: dict) -> list[list[str]]:
    return [
        merge.split(" ") if isinstance(merge, str) else merge
        for merge in definition["model"]["merges"]
    ]


def _broadcast_tokenizer(df: DataFrame, path: str) -> Broadcast:
    """Broadcast a tokenizer after validating that merging in ascending rank order reproduces the library's ids."""
    definition = read_tokenizer_definition(path)
    model = definition["model"]
    decoder = definition["decoder"]
    unsupported_options = ("dropout", "continuing_subword_prefix", "ignore_merges")
    if (
        model["type"] != "BPE"
        or any(map(model.get, unsupported_options))
        or "ByteLevel" not in str(definition["pre_tokenizer"])
    ):
        raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")
    if decoder and decoder["type"] != "ByteLevel":
        raise ValueError(
            f"{path} has a decoder of the unsupported type {decoder['type']}"
        )
    merges = _parse_merges(definition)
    rank_by_token = {left + right: rank for rank, (left, right) in enumerate(merges)}
    if len(rank_by_token) < len(merges) or any(
        rank_by_token.get(token, -1) > rank
        for rank, pair in enumerate(merges)
        for token in pair
    ):
        raise ValueError(
            f"{path} has merges that make a token twice or use it before it is made"
        )
    return broadcast_tokenizer(df.sparkSession, definition)
