"""Arrow and numpy helpers for the work that operators do on batches of texts inside a task."""

from collections.abc import Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit

WHITESPACE = r"\x20\x09-\x0D"
CHUNK_BYTES = 4 << 20
# What a row costs beside its content, so that a run of empty rows is cut too.
ROW_BYTES = 256


class TokenizedTexts(NamedTuple):
    """The words of some texts. Text i is ``vocabulary[codes[bounds[i]:bounds[i + 1]]]``."""

    codes: np.ndarray
    bounds: np.ndarray
    vocabulary: pa.Array


def text_or_empty() -> Column:
    """The column ``text``, with null as the empty text."""
    return coalesce(col("text"), lit("")).alias("text")


def select_texts(docs: DataFrame, *more: Column | str) -> DataFrame:
    """Only ``doc_id``, the `whole_text` and the columns asked for, so that no other column can clash."""
    return docs.select(col("doc_id").cast("long"), text_or_empty(), *more)


def unique_column_name(rows: DataFrame, name: str) -> str:
    """The name, with as many underscores after it as it takes to differ from all columns of the frame."""
    taken = {column.lower() for column in rows.columns}
    while name.lower() in taken:
        name += "_"
    return name


def slice_by_size(sizes: np.ndarray, limit: int) -> list[slice]:
    """Cut rows into runs that exceed ``limit`` bytes by one row at most."""
    runs = np.cumsum(sizes + ROW_BYTES, dtype=np.int64) // limit
    starts = np.flatnonzero(np.diff(runs, prepend=-1)).tolist()
    return [slice(start, stop) for start, stop in pairwise([*starts, len(sizes)])]


def split_batches(
    batches: Iterable[pa.RecordBatch], limit: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Cut batches by the size of their ``text``, which bounds the memory of the arrays made from each."""
    for batch in batches:
        for run in slice_by_size(pc.binary_length(batch["text"]).to_numpy(), limit):
            yield batch[run]


def to_utf8_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of the texts end to end, and the bounds of each text in them."""
    texts = texts.cast(pa.large_string())
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


def tokenize_words(texts: pa.Array) -> TokenizedTexts:
    """Lower-case A-Z and split at ASCII white space."""
    fields = pc.ascii_split_whitespace(pc.ascii_lower(texts))
    flat = fields.flatten()
    is_word = pc.binary_length(flat).to_numpy() > 0
    words = flat.filter(is_word).dictionary_encode()
    return TokenizedTexts(
        words.indices.to_numpy(),
        sizes_to_offsets(is_word)[get_list_offsets(fields)],
        words.dictionary,
    )


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Where runs of these sizes start when laid end to end, and where the last one stops."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def get_list_offsets(lists: pa.Array) -> np.ndarray:
    """The bounds of each list in ``lists.flatten()``."""
    offsets = lists.offsets.to_numpy()
    return offsets - offsets[0]


def to_list_array(values: np.ndarray | pa.Array, bounds: np.ndarray) -> pa.ListArray:
    """The runs of ``values`` as an Arrow list each."""
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), values)


def concat_segments(parts: pa.Array, bounds: np.ndarray) -> pa.Array:
    """Each run of a large string or large binary array as one value, without copying the bytes."""
    _, offsets, data = parts.buffers()
    starts = np.frombuffer(offsets, np.int64)[parts.offset + bounds]
    return pa.Array.from_buffers(
        parts.type, len(bounds) - 1, [None, pa.py_buffer(starts), data]
    )


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The indices of several ranges, end to end."""
    bounds = sizes_to_offsets(sizes)
    return np.arange(bounds[-1]) + np.repeat(starts - bounds[:-1], sizes)


def offsets_to_segment_ids(bounds: np.ndarray) -> np.ndarray:
    """For each element, the number of the run that holds it."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def sum_segments(
    values: np.ndarray, bounds: np.ndarray, dtype: type = np.float64
) -> np.ndarray:
    """The sum of each run; 0 for an empty one."""
    sums = np.zeros(len(bounds) - 1, dtype)
    filled = np.diff(bounds) > 0
    if filled.any():
        sums[filled] = np.add.reduceat(values, bounds[:-1][filled], dtype=dtype)
    return sums


def splitmix64(keys: np.ndarray) -> np.ndarray:
    """A one-to-one hash of unsigned 64-bit numbers (the SplitMix64 finaliser)."""
    keys = (keys ^ (keys >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    keys = (keys ^ (keys >> 27)) * np.uint64(0x94D049BB133111EB)
    return keys ^ (keys >> 31)


def resolve_filesystem(uri: str) -> tuple[FileSystem, str]:
    """The file system and path by which a task reaches a shared folder. Hadoop's ``s3a`` is pyarrow's ``s3``."""
    return FileSystem.from_uri(uri.replace("s3a://", "s3://", 1))
