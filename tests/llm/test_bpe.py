import hashlib
import json
import random

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from tests.llm.corpus import EDGE_CASE_TEXTS, documents, sort_rows, collect_sorted_rows
from towerlake.llm import bpe, pieces, queries
from towerlake.llm.pieces import tokenizer_path


def reference_round_trip(path, rows):
    tokenizer = Tokenizer.from_file(path)
    encoded = [
        (doc_id, tokenizer.encode(text or "", add_special_tokens=False).ids)
        for doc_id, text in rows
    ]
    return [
        (doc_id, ids, tokenizer.decode(ids, skip_special_tokens=False))
        for doc_id, ids in encoded
    ]


@pytest.mark.parametrize("name", [queries.WORD_TOKENIZER, queries.BYTE_TOKENIZER])
def test_encode_and_decode_match_reference_tokenizer(spark, name):
    rng = random.Random(1)
    alphabet = [*"aab  \n\t'st1.!ΣéÉ́    字", "<|endoftext|>"]
    random_texts = ["".join(rng.choices(alphabet, k=40)) for _ in range(300)]
    rows = [*enumerate([*EDGE_CASE_TEXTS, *random_texts]), (None, "no id"), (3, "one")]
    path = tokenizer_path(name)
    docs = documents(spark, rows)
    expected = sort_rows(reference_round_trip(path, rows))
    assert collect_sorted_rows(bpe.encode_and_decode(docs, path)) == expected
    assert collect_sorted_rows(bpe.decode(bpe.encode(docs, path), path)) == expected


def test_bpe_digests_query_matches_reference(spark, data_dir):
    rows = (
        queries.read_table(spark, data_dir, "documents")
        .select("doc_id", "text")
        .collect()
    )
    expected = [
        (
            doc_id,
            len(ids),
            *(
                hashlib.sha256(text.encode()).hexdigest()
                for text in (" ".join(map(str, ids)), decoded)
            ),
        )
        for doc_id, ids, decoded in reference_round_trip(
            tokenizer_path(queries.WORD_TOKENIZER), rows
        )
    ]
    assert collect_sorted_rows(queries.bpe_digests(spark, data_dir)) == sort_rows(
        expected
    )


def test_overlapping_pairs_merge_left_to_right_within_word_boundaries():
    merged = bpe.MergeRules([(0, 0, 1), (1, 0, 2)]).apply(
        np.zeros(9, np.int32), np.array([0, 5, 6, 9])
    )
    assert merged.to_pylist() == [[1, 2], [0], [2]]


@pytest.mark.parametrize("memory, calls", [(1 << 20, [3, 1]), (0, [3, 3])])
def test_piece_is_tokenized_only_on_cache_miss(monkeypatch, memory, calls):
    monkeypatch.setattr(pieces, "MEMORY_BYTES", memory)
    batch_sizes = []

    def fake_tokenize(uncached_pieces):
        batch_sizes.append(len(uncached_pieces))
        return pa.array(
            [[len(piece)] for piece in uncached_pieces], pa.list_(pa.int32())
        )

    encoder = pieces.PieceEncoder(fake_tokenize)
    assert encoder.encode(pa.array(["a bb ccc bb", ""])).to_pylist() == [
        [1, 3, 4, 3],
        [],
    ]
    assert encoder.encode(pa.array(["a dddd bb"])).to_pylist() == [[1, 5, 3]]
    assert batch_sizes == calls


def test_skips_unknown_ids_and_handles_empty_input(spark):
    path = tokenizer_path(queries.BYTE_TOKENIZER)
    tokens_df = spark.createDataFrame(
        [(1, [64, None, -3, 10**6, 65]), (2, None)], "doc_id long, token_ids array<int>"
    )
    assert collect_sorted_rows(bpe.decode(tokens_df, path), "doc_id", "decoded") == [
        (1, "ab"),
        (2, ""),
    ]
    assert bpe.encode_and_decode(documents(spark, []), path).count() == 0


def test_rejects_out_of_order_merges(spark, tmp_path):
    definition = pieces.read_tokenizer_definition(
        tokenizer_path(queries.BYTE_TOKENIZER)
    )
    definition["model"]["merges"].reverse()
    (tmp_path / "reversed.json").write_text(json.dumps(definition))
    with pytest.raises(ValueError, match="before it is made"):
        bpe.encode(documents(spark, []), str(tmp_path / "reversed.json"))
