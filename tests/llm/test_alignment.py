import random
import re
from collections import Counter, defaultdict
from functools import cache
from hashlib import sha256
from itertools import accumulate, pairwise

import numpy as np
import pytest
from pyspark.sql.functions import array, zip_with
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    sort_rows,
    generate_text,
    collect_sorted_rows,
)
from towerlake.llm import alignment, merge_path, queries
from towerlake.llm.pieces import tokenizer_path

TEXTS = [
    *EDGE_CASE_TEXTS,
    *(generate_text(seed, 40) for seed in range(1, 20)),
    " ",
    "ends in a space ",
    "  two  before\n\n and after   ",
    "the mark ▁ cannot be spelt back",
    "<s> </s> <unk> <0x41>",
]
ROWS = [*enumerate(TEXTS), (3, TEXTS[3]), (3, TEXTS[4]), (None, TEXTS[12])]


def paths():
    return tokenizer_path(queries.BYTE_TOKENIZER), tokenizer_path(
        queries.PIECE_TOKENIZER
    )


@cache
def libraries():
    byte_tokenizer = Tokenizer.from_file(paths()[0])
    byte_tokenizer.encode_special_tokens = True
    return byte_tokenizer, SentencePieceProcessor(model_file=paths()[1])


@cache
def by_the_byte(text):
    """Compute the reference groups and links for a full text by mapping each byte to its token in both tokenizers."""
    byte_tokenizer, sp_model = libraries()
    if not text or "▁" in text:
        return [], []
    encoding = byte_tokenizer.encode(" " + text, add_special_tokens=False)
    b_ids = sp_model.encode(text)
    a_ids = encoding.ids
    b_pieces = (re.sub("<0x..>", "?", piece) for piece in sp_model.id_to_piece(b_ids))
    a_byte_to_token = [i for i, token in enumerate(encoding.tokens) for _ in token]
    b_byte_to_token = [
        i for i, piece in enumerate(b_pieces) for _ in piece.replace("▁", " ").encode()
    ]
    link_ends = {
        pair: offset + 1
        for offset, pair in enumerate(
            zip(a_byte_to_token, b_byte_to_token, strict=True)
        )
    }
    groups = []
    for (prev_a, prev_b), (a, b) in pairwise([(-1, -1), *link_ends]):
        if a != prev_a and b != prev_b:
            groups.append(([], []))
        groups[-1][0].extend([a_ids[a]] * (a != prev_a))
        groups[-1][1].extend([b_ids[b]] * (b != prev_b))
    return groups, [(a_ids[a], b_ids[b], end) for (a, b), end in link_ends.items()]


def format_groups(groups):
    return ";".join(
        "|".join(",".join(map(str, side)) for side in group) for group in groups
    )


def expected_support(rows):
    counts = Counter(link[:2] for _, text in rows for link in by_the_byte(text)[1])
    max_counts = defaultdict(int)
    for (_, b_id), count in counts.items():
        max_counts[b_id] = max(max_counts[b_id], count)
    for doc_id, text in rows:
        groups, links = by_the_byte(text)
        yield (
            doc_id,
            *(sum(len(group[side]) for group in groups) for side in (0, 1)),
            len(groups),
            len(links),
            sum(counts[a, b] == max_counts[b] for a, b, _ in links),
            sum(counts[a, b] for a, b, _ in links),
            sha256(format_groups(groups).encode()).hexdigest() if groups else "",
        )


@pytest.mark.parametrize("piece_steps", [1, 2, 3, 7, 64])
def test_overlaps_and_groups_match_brute_force_for_any_chunk_size(piece_steps):
    rng = random.Random(piece_steps)
    for size in [0, 1, 2, *rng.choices(range(3, 60), k=60)]:
        a, b = (
            sorted({*rng.sample(range(1, size + 1), rng.randint(0, size)), size} - {0})
            for _ in "ab"
        )
        expected = [
            (i, j, sum(end <= max(a_start, b_start) for end in {*a} & {*b}))
            for i, (a_start, a_end) in enumerate(pairwise([0, *a]))
            for j, (b_start, b_end) in enumerate(pairwise([0, *b]))
            if max(a_start, b_start) < min(a_end, b_end)
        ]
        actual = merge_path.find_overlaps(
            np.array(a, np.int32), np.array(b, np.int32), piece_steps
        )
        assert list(zip(*actual, strict=True)) == expected


def test_diagonal_splits_match_sequential_merge():
    a = np.array([2, 3, 7, 8, 9])
    b = np.array([1, 3, 4, 9])
    merged = sorted([(end, "a") for end in a] + [(end, "b") for end in b])
    expected_splits = list(accumulate((side == "a" for _, side in merged), initial=0))
    assert (
        merge_path.find_diagonal_splits(a, b, np.arange(10)).tolist() == expected_splits
    )


def test_groups_links_and_spans_match_full_text_reference(spark):
    aligned_df = alignment.align_tokenizations(documents(spark, ROWS), *paths())
    links_col = zip_with(
        "links",
        "link_ends",
        lambda pair, end: array(*alignment.unpack_id_pair(pair), end),
    )
    expected = [(doc_id, *by_the_byte(text)) for doc_id, text in ROWS]
    assert collect_sorted_rows(
        aligned_df.select("doc_id", "groups", links_col)
    ) == sort_rows(
        (doc_id, format_groups(groups), list(map(list, links)))
        for doc_id, groups, links in expected
    )


@pytest.mark.parametrize("common_pairs", [alignment.COMMON_PAIRS, 5])
def test_support_is_corpus_wide_regardless_of_broadcast_limit(
    spark, tmp_path, monkeypatch, common_pairs
):
    monkeypatch.setattr(alignment, "COMMON_PAIRS", common_pairs)
    documents(spark, ROWS).write.parquet(str(tmp_path / "documents.parquet"))
    assert collect_sorted_rows(
        queries.token_alignment(spark, str(tmp_path))
    ) == sort_rows(expected_support(ROWS))


def test_sample_corpus_matches_reference_tokenizers(spark, data_dir):
    rows = collect_sorted_rows(
        queries.read_table(spark, data_dir, "documents"), "doc_id", "text"
    )
    assert collect_sorted_rows(queries.token_alignment(spark, data_dir)) == sort_rows(
        expected_support(rows)
    )


def test_link_support_counts_ties_as_best_and_preserves_extra_columns(spark):
    first_pair, second_pair, rare_pair = (a_id << 32 | 7 for a_id in (1, 2, 3))
    rows = [
        ("x", [first_pair, second_pair, rare_pair]),
        ("y", [first_pair, second_pair]),
    ]
    aligned_df = spark.createDataFrame(rows, "row string, links array<long>")
    assert collect_sorted_rows(alignment.with_link_support(aligned_df)) == [
        ("x", 3, 2, 5),
        ("y", 2, 2, 4),
    ]


@pytest.mark.parametrize("rows", [[], [(1, None), (2, "")]])
def test_handles_input_without_tokens(spark, rows):
    result_df = alignment.with_link_support(
        alignment.align_tokenizations(documents(spark, rows), *paths())
    )
    assert collect_sorted_rows(result_df) == [
        (doc_id, 0, 0, 0, "", [], 0, 0, 0) for doc_id, _ in rows
    ]


def test_rejects_non_byte_level_tokenizer(spark):
    with pytest.raises(ValueError, match="no byte-level"):
        alignment.align_tokenizations(
            documents(spark, []), tokenizer_path(queries.WORD_TOKENIZER), paths()[1]
        )
