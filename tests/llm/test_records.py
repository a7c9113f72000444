import json
import random
import struct
import zlib
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    sort_rows,
    generate_text,
    collect_sorted_rows,
)
from towerlake.llm import queries, records
from towerlake.llm.pieces import (
    read_tokenizer_definition,
    split_pieces,
    uses_byte_level_regex,
    tokenizer_path,
)


def expected_records(rows, end_id=2):
    tokenizer = Tokenizer.from_file(tokenizer_path(queries.BYTE_TOKENIZER))
    encoded_docs = [
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, end_id]
        for _, text in rows
    ]
    offsets = accumulate(map(len, encoded_docs), initial=0)
    return [
        (doc_id, offset, np.array(token_ids, "<u4").tobytes())
        for (doc_id, _), offset, token_ids in zip(rows, offsets, encoded_docs)
    ]


def write(spark, rows, output_dir, end_id=2):
    return records.write_records(
        documents(spark, rows),
        str(output_dir),
        tokenizer_path(queries.BYTE_TOKENIZER),
        end_id,
    )


@pytest.mark.parametrize("end_id", [2, 70_000])
def test_edge_case_rows_round_trip_in_id_order_across_shards(
    spark, many_partitions, tmp_path, end_id
):
    rows = [
        (None, "no id"),
        (-1, "twice"),
        (-1, "twice"),
        *enumerate([*EDGE_CASE_TEXTS, *(generate_text(n, 9) for n in range(50))]),
    ]
    index = write(spark, rows[::-1], tmp_path, end_id)
    # Simulate a failed task attempt, which leaves an orphaned shard that the index does not reference.
    (tmp_path / "records" / "shard-00000000-lost.rec").write_bytes(b"half a record")
    assert index.select("file").distinct().count() > 1
    expected = expected_records(rows, end_id)
    assert collect_sorted_rows(records.read_records(index, str(tmp_path))) == sort_rows(
        expected
    )
    shuffled = [
        tuple(row)
        for row in records.read_shuffled(spark, str(tmp_path), seed=1).collect()
    ]
    assert shuffled != expected and sort_rows(shuffled) == sort_rows(expected)


def test_offsets_for_duplicate_ids_are_independent_of_input_order(
    spark, many_partitions, tmp_path
):
    rows = [(7, generate_text(n, 1 + n)) for n in range(30)]
    forward_index, reversed_index = (
        write(spark, rows[::step], tmp_path / str(step)) for step in (1, -1)
    )
    assert collect_sorted_rows(
        forward_index, "start", "n_tokens"
    ) == collect_sorted_rows(reversed_index, "start", "n_tokens")
    assert forward_index.select("file").distinct().count() > 1


def test_query_matches_reference_tokenizer(spark, data_dir):
    rows = (
        queries.read_table(spark, data_dir, "documents")
        .select("doc_id", "text")
        .orderBy("doc_id")
        .collect()
    )
    expected = [
        (doc_id, offset, len(payload) // 4, zlib.crc32(payload))
        for doc_id, offset, payload in expected_records(rows)
    ]
    assert collect_sorted_rows(queries.token_records(spark, data_dir)) == sort_rows(
        expected
    )


def test_splitting_on_punctuation_and_newlines_preserves_token_ids():
    assert split_pieces(pa.array(["One, two.\nThree"]), True)[0].to_pylist() == [
        "One",
        ",",
        " two",
        ".",
        "\n",
        "Three",
    ]
    # Generate synthetic texts that put every character class next to a split boundary.
    rng = random.Random(0)
    fragments = [
        *"aZ7é漢.,:;!?'@[`{ \n\n\n\r\t\x1c\x7f\x85\u00a0",
        "'s",
        "'ll",
        "<|endoftext|>",
    ]
    rows = [(n, "".join(rng.choices(fragments, k=n % 25))) for n in range(20_000)]
    encoder = records._Encoder(
        json.dumps(read_tokenizer_definition(tokenizer_path(queries.BYTE_TOKENIZER)))
    )
    encoded_docs = encoder.encode(pa.array([text for _, text in rows])).to_pylist()
    assert [
        np.array([*token_ids, 2], "<u4").tobytes() for token_ids in encoded_docs
    ] == [payload for *_, payload in expected_records(rows)]


def test_punctuation_splitting_requires_standard_byte_level_regex():
    base_definition = read_tokenizer_definition(tokenizer_path(queries.BYTE_TOKENIZER))
    assert uses_byte_level_regex(base_definition)
    for override in [
        {"normalizer": {"type": "NFKC"}},
        {"pre_tokenizer": None},
        {"pre_tokenizer": base_definition["pre_tokenizer"] | {"use_regex": False}},
        {
            "pre_tokenizer": base_definition["pre_tokenizer"]
            | {"add_prefix_space": True}
        },
        {"added_tokens": [{"content": "user:"}]},
    ]:
        assert not uses_byte_level_regex(base_definition | override)


def test_record_encodes_length_and_payload_with_masked_checksums():
    def masked_crc32(data):
        crc = zlib.crc32(data)
        return (((crc >> 15) + (crc << 17)) % 2**32 + 0xA282EAD8) % 2**32

    assert struct.unpack("<QI3sI", records.encode_record(b"abc")) == (
        3,
        masked_crc32(struct.pack("<Q", 3)),
        b"abc",
        masked_crc32(b"abc"),
    )


def test_decode_rejects_truncated_or_corrupted_records():
    record = records.encode_record(b"payload")
    for corrupted in [
        record[:-1],
        *(
            record[:i] + bytes([record[i] ^ 1]) + record[i + 1 :]
            for i in range(len(record))
        ),
    ]:
        with pytest.raises(ValueError):
            records.decode_record(corrupted)


def test_empty_input_writes_empty_dataset_that_cannot_be_overwritten(spark, tmp_path):
    assert records.read_records(write(spark, [], tmp_path), str(tmp_path)).count() == 0
    with pytest.raises(FileExistsError):
        write(spark, [(1, "more")], tmp_path)
