"""Store token ids as length-delimited binary records, with an offset index for shuffled reads.

A dataset consists of shard files under ``records/`` and a Parquet table under ``index/``. Numbers are little-endian::

    record  = length: u64, masked CRC-32 of length: u32, payload, masked CRC-32 of payload: u32
    payload = has doc_id: u8, doc_id: i64, bytes per id: u8, token ids

Checksums are masked with a bit rotation and an added constant, so records can safely be nested.

Each task attempt writes a uniquely named shard, and only shards referenced by the index, which Spark commits, belong
to the dataset. At worst, a lost executor leaves an orphaned file.

Each input row produces one record, including duplicates. Null document ids sort first, and ties are broken by a hash
of the text. Null text is treated as empty and produces only the end token. Texts are never truncated, other columns
are ignored, and empty input produces an empty index.
"""

import json
import os
import struct
import zlib
from collections.abc import Iterator
from contextlib import ExitStack
from functools import partial
from itertools import chain, groupby, pairwise
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, lit, xxhash64
from tokenizers import Tokenizer

from towerlake.llm.batches import (
    CHUNK_BYTES,
    sizes_to_offsets,
    split_batches,
    slice_by_size,
    get_list_offsets,
    to_list_array,
    resolve_filesystem,
    select_texts,
)
from towerlake.llm.pieces import (
    PieceEncoder,
    get_cached_tokenizer,
    read_tokenizer_definition,
    broadcast_tokenizer,
    uses_byte_level_regex,
)
from towerlake.sources.folders import Folder
from towerlake.sources.scratch import intermediate_tables, materialize

INDEX_SCHEMA = (
    "doc_id long, file string, offset long, length long, n_tokens long, start long"
)
_LENGTH, _CHECKSUM, _HEADER = "<Q", "<I", "<?qB"
_MASK_DELTA = 0xA282EAD8
_PIECES_PER_CALL = 10_000
# These tasks use little other memory, so they can afford larger chunks and a larger piece cache.
_ENCODE_BYTES, _MEMORY_BYTES = 8 << 20, 64 << 20


def write_records(
    docs: DataFrame, folder: str, tokenizer_path: str, end_id: int
) -> DataFrame:
    """Tokenize the documents, write them in ascending ``doc_id`` order, and return the index (see `read_index`).

    Args:
        folder: Output folder, accessible to both Spark and pyarrow. It must not already contain an index.
        tokenizer_path: Path to a JSON file in the ``tokenizers`` library format.
        end_id: Token id appended to each document.
    """
    spark = docs.sparkSession
    target = Folder(docs.sparkSession, folder)
    if target.holds("index"):
        raise FileExistsError(f"{folder} already holds a dataset")
    shared = broadcast_tokenizer(spark, read_tokenizer_definition(tokenizer_path))
    (target / "records").create()
    write_partition = partial(
        _write_shard, uri=(target / "records").uri(), shared=shared, end_id=end_id
    )
    sort_keys = ["doc_id", xxhash64("text")]
    sorted_docs = (
        select_texts(docs)
        .repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
    )
    with intermediate_tables():
        entries = materialize(sorted_docs.mapInArrow(write_partition, INDEX_SCHEMA))
        # One row per task. Shard file names sort in document order.
        shards = entries.groupBy("file").agg(F.sum("n_tokens").alias("size"))
        shards = shards.select(
            "file",
            (F.sum("size").over(Window.orderBy("file")) - col("size")).alias("before"),
        )
        index = entries.join(broadcast(shards), "file").withColumn(
            "start", col("before") + col("start")
        )
        index.select(*entries.columns).write.parquet(target.path_of("index"))
    return read_index(spark, folder)


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    """Read each record's ``doc_id``, ``file``, ``offset``, ``length``, ``n_tokens`` and token offset ``start``."""
    return spark.read.schema(INDEX_SCHEMA).parquet(
        Folder(spark, folder).path_of("index")
    )


def read_records(index: DataFrame, folder: str) -> DataFrame:
    """Read ``doc_id``, ``start`` and ``ids`` for the given index rows, preserving their order.

    ``ids`` is binary, with four bytes per token id. A length or checksum mismatch fails the job.
    """
    read_partition = partial(
        _read_records, uri=(Folder(index.sparkSession, folder) / "records").uri()
    )
    entries = index.select("file", "offset", "length", "start")
    return entries.mapInArrow(read_partition, "doc_id long, start long, ids binary")


def read_shuffled(spark: SparkSession, folder: str, seed: int) -> DataFrame:
    """Read all records in a pseudorandom order determined by the seed. Only the index is shuffled."""
    return read_records(
        read_index(spark, folder).orderBy(xxhash64("start", lit(seed)), "start"), folder
    )


def encode_record(payload: bytes) -> bytes:
    """Frame a payload with its length and checksums."""
    length = struct.pack(_LENGTH, len(payload))
    return b"".join(
        [length, _masked_checksum(length), payload, _masked_checksum(payload)]
    )


def decode_record(record: bytes) -> bytes:
    """Validate a record and return its payload.

    Raises:
        ValueError: If the record is truncated or corrupt.
    """
    payload = record[
        struct.calcsize(_LENGTH)
        + struct.calcsize(_CHECKSUM) : -struct.calcsize(_CHECKSUM)
    ]
    if encode_record(payload) != record:
        raise ValueError("a record's length or checksum is wrong")
    return payload


def _masked_checksum(data: bytes) -> bytes:
    checksum = zlib.crc32(data)
    return struct.pack(
        _CHECKSUM, ((checksum >> 15 | checksum << 17) + _MASK_DELTA) & 0xFFFFFFFF
    )


class _Encoder:
    def __init__(self, source: str) -> None:
        # Each task has one core, so extra threads would only contend with other tasks.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(source)
        self.largest_id = max(self._tokenizer.get_vocab().values())
        self.encode = PieceEncoder(
            self._encode_pieces,
            _MEMORY_BYTES,
            uses_byte_level_regex(json.loads(source)),
        ).encode

    def _encode_pieces(self, pieces: list[str]) -> pa.ListArray:
        arrays = [pa.array([], pa.list_(pa.int32()))]
        for start in range(0, len(pieces), _PIECES_PER_CALL):
            encodings = self._tokenizer.encode_batch_fast(
                pieces[start : start + _PIECES_PER_CALL], add_special_tokens=False
            )
            ids = [encoding.ids for encoding in encodings]
            arrays.append(
                to_list_array(
                    np.fromiter(chain.from_iterable(ids), np.int32),
                    sizes_to_offsets(list(map(len, ids))),
                )
            )
        return pa.concat_arrays(arrays)


def _write_shard(
    batches: Iterator[pa.RecordBatch], uri: str, shared: Broadcast, end_id: int
) -> Iterator[pa.RecordBatch]:
    file_name = f"shard-{TaskContext.get().partitionId():08d}-{uuid4().hex}.rec"
    file_system, folder = resolve_filesystem(uri)
    stream, byte_offset, token_offset = None, 0, 0
    with ExitStack() as stack:
        for chunk in split_batches(batches, _ENCODE_BYTES):
            stream = stream or stack.enter_context(
                file_system.open_output_stream(f"{folder}/{file_name}")
            )
            encoder = get_cached_tokenizer(shared, _Encoder)
            sequences, id_width = encoder.encode(chunk["text"]), (
                2 if max(encoder.largest_id, end_id) < 1 << 16 else 4
            )
            ids, doc_offsets = sequences.flatten().to_numpy().astype(
                f"<u{id_width}"
            ), get_list_offsets(sequences)
            end_bytes = end_id.to_bytes(id_width, "little")
            records = [
                encode_record(
                    struct.pack(_HEADER, doc_id is not None, doc_id or 0, id_width)
                    + ids[start:stop].tobytes()
                    + end_bytes
                )
                for doc_id, (start, stop) in zip(
                    chunk["doc_id"].to_pylist(), pairwise(doc_offsets), strict=True
                )
            ]
            stream.write(b"".join(records))
            byte_offsets, token_offsets = byte_offset + sizes_to_offsets(
                list(map(len, records))
            ), token_offset + sizes_to_offsets(np.diff(doc_offsets) + 1)
            byte_offset, token_offset = byte_offsets[-1], token_offsets[-1]
            location_cols = {
                "file": pa.repeat(file_name, len(chunk)),
                "offset": byte_offsets[:-1],
                "length": np.diff(byte_offsets),
            }
            yield pa.record_batch(
                {
                    "doc_id": chunk["doc_id"],
                    **location_cols,
                    "n_tokens": np.diff(token_offsets),
                    "start": token_offsets[:-1],
                }
            )


def _read_records(
    batches: Iterator[pa.RecordBatch], uri: str
) -> Iterator[pa.RecordBatch]:
    file_system, folder = resolve_filesystem(uri)
    for entries in (
        batch[row_slice]
        for batch in batches
        for row_slice in slice_by_size(batch["length"].to_numpy(), CHUNK_BYTES)
    ):
        doc_ids, sequences = [], []
        for file_name, file_entries in groupby(
            entries.to_pylist(), key=lambda entry: entry["file"]
        ):
            with file_system.open_input_file(f"{folder}/{file_name}") as shard:
                for entry in file_entries:
                    payload = decode_record(
                        shard.read_at(entry["length"], entry["offset"])
                    )
                    has_id, doc_id, id_width = struct.unpack_from(_HEADER, payload)
                    doc_ids.append(doc_id if has_id else None)
                    ids = np.frombuffer(
                        payload, f"<u{id_width}", offset=struct.calcsize(_HEADER)
                    )
                    sequences.append(ids.astype("<u4").tobytes())
        yield pa.record_batch(
            {
                "doc_id": pa.array(doc_ids, pa.int64()),
                "start": entries["start"],
                "ids": pa.array(sequences, pa.binary()),
            }
        )
