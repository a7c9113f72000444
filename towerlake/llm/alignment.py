"""Token alignment between two tokenizers, for cross-tokenizer model distillation.

Tokenizers A and B both encode the text with a leading space. A *link* is an A token and a B token whose byte ranges
overlap. Token boundaries common to both tokenizers split the text into *groups*, the shortest token spans that cover
the same bytes. Both are computed by `merge_path`. Counting links by ID pair across a corpus gives the best-matching
A token for each B token.

Each input row produces one output row, including duplicates and rows with a null ``doc_id``, and duplicates count
once per occurrence. Texts are never truncated. A text that is null, empty or does not round-trip exactly through both
tokenizers has no tokens, groups or links. Columns other than ``doc_id`` and ``text`` are ignored, and empty input
produces an empty result.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    desc,
    explode,
    monotonically_increasing_id,
    shiftright,
    size,
    when,
)

from towerlake.llm import merge_path, token_bytes
from towerlake.llm.batches import (
    sizes_to_offsets,
    split_batches,
    slice_by_size,
    concat_segments,
    to_list_array,
    select_texts,
    unique_column_name,
)
from towerlake.llm.token_bytes import TokenBatch
from towerlake.sources.scratch import materialize, materialized

SCHEMA = "doc_id long, n_a long, n_b long, n_groups long, groups string, links array<long>, link_ends array<int>"
# Number of most frequent pairs to broadcast. Any other pair accounts for less than 1 / COMMON_PAIRS of all links.
COMMON_PAIRS = 1_000_000

_ID_BITS = 32
_MERGE_BYTES = 256 << 10
# Separator after each ID in the ``groups`` string: within a side, after side A, after side B and at the end of a text.
_SEPARATORS = (",", "|", ";", "")


def align_tokenizations(
    docs: DataFrame, tokenizer_a: str, tokenizer_b: str
) -> DataFrame:
    """Align the two tokenizations of each document without a shuffle.

    Args:
        tokenizer_a: Path to a byte-level ``.json`` file from the tokenizers library, or to a SentencePiece model.
        tokenizer_b: Path to the second tokenizer, in either format.

    Returns:
        ``doc_id``, the counts ``n_a``, ``n_b`` and ``n_groups``, and all token IDs serialized in ``groups`` as
        ``a1,a2|b1;a3|b2,b3``. ``links`` holds each link's packed ID pair (see `unpack_id_pair`). ``link_ends`` holds
        the byte offset where each overlap ends and the next begins, measured from the leading space.
    """
    shared = token_bytes.broadcast_tokenizer_pair(
        docs.sparkSession, tokenizer_a, tokenizer_b
    )
    return select_texts(docs).mapInArrow(partial(_align_batches, shared=shared), SCHEMA)


def unpack_id_pair(pair: Column) -> tuple[Column, Column]:
    """Unpack an element of ``links`` into ``a_id`` (upper 32 bits) and ``b_id`` (lower 32 bits)."""
    a_id = shiftright(pair, _ID_BITS)
    b_id = pair % (1 << _ID_BITS)
    return a_id.cast("int").alias("a_id"), b_id.cast("int").alias("b_id")


def count_token_pairs(aligned: DataFrame) -> DataFrame:
    """Count links per ``pair``, returning its ``a_id``, ``b_id``, ``count`` and an ``is_best`` flag.

    ``is_best`` marks the most frequent pair for each B ID, including ties. The number of pairs per B ID is bounded
    by A's vocabulary size.
    """
    counts_df = aligned.select(explode("links").alias("pair")).groupBy("pair").count()
    is_best = col("count") == F.max("count").over(Window.partitionBy("b_id"))
    return counts_df.select("pair", *unpack_id_pair(col("pair")), "count").withColumn(
        "is_best", is_best
    )


@materialized
def with_link_support(aligned: DataFrame) -> DataFrame:
    """Replace ``links`` with corpus-wide support statistics, tokenizing the texts only once.

    ``n_links`` is the row's link count, ``n_best`` counts links whose pair is flagged ``is_best``, and ``count_sum``
    sums their corpus counts over all of the row's links. Other columns are materialized and passed through, so drop
    unneeded ones first.
    """
    row_id_col = unique_column_name(aligned, "row")
    materialized_df = materialize(
        aligned.withColumns(
            {"n_links": size("links"), row_id_col: monotonically_increasing_id()}
        )
    )
    pairs_df = materialize(
        count_token_pairs(materialized_df).select(
            "pair", "count", col("is_best").cast("long")
        )
    )
    common_pairs_df = broadcast(
        pairs_df.orderBy(desc("count"), "pair").limit(COMMON_PAIRS)
    )

    # Pre-aggregate each row's common pairs map-side, under a sentinel key that matches no pair and no other row.
    links_df = materialized_df.select(
        col(row_id_col).alias("row"), explode("links").alias("pair")
    ).join(common_pairs_df, "pair", "left")
    join_key = (
        when(col("count").isNull(), col("pair"))
        .otherwise(-1 - col("row"))
        .alias("pair")
    )
    partial_sums_df = links_df.groupBy("row", join_key).agg(
        count("*").alias("times"),
        F.sum("is_best").alias("n_best"),
        F.sum("count").alias("count_sum"),
    )
    sum_cols = {"n_best": "is_best", "count_sum": "count"}
    support_df = (
        partial_sums_df.join(pairs_df, "pair", "left")
        .groupBy(col("row").alias(row_id_col))
        .agg(
            *(
                F.sum(coalesce(name, col("times") * col(source_col))).alias(name)
                for name, source_col in sum_cols.items()
            )
        )
    )
    passthrough_df = materialized_df.drop("links", *sum_cols).withColumn(
        "n_links", col("n_links").cast("long")
    )
    return (
        passthrough_df.join(support_df, row_id_col, "left")
        .fillna(0, list(sum_cols))
        .drop(row_id_col)
    )


def _align_batches(
    batches: Iterator[pa.RecordBatch], shared: Broadcast
) -> Iterator[pa.RecordBatch]:
    tokenizers = token_bytes.load(shared)
    id_strings = _build_id_strings(tokenizers.vocabulary_size)
    for chunk in split_batches(batches):
        row_slices = slice_by_size(
            pc.binary_length(chunk["text"]).to_numpy(), _MERGE_BYTES
        )
        for row_slice, (a, b) in zip(
            row_slices, tokenizers.encode(chunk["text"], row_slices), strict=True
        ):
            yield pa.record_batch(
                {
                    "doc_id": chunk["doc_id"][row_slice],
                    **_build_alignment_columns(a, b, id_strings),
                }
            )
        pa.default_memory_pool().release_unused()


def _build_alignment_columns(
    a: TokenBatch, b: TokenBatch, id_strings: pa.Array
) -> dict[str, np.ndarray | pa.Array]:
    """Align a batch of concatenated texts. Both tokenizers end a token at each text boundary, so no group crosses one."""
    overlaps = merge_path.find_overlaps(a.ends, b.ends)
    link_offsets = np.searchsorted(overlaps.a, a.bounds)
    text_starts = np.concatenate([[0], a.ends])[a.bounds[:-1]]
    link_ends = np.minimum(a.ends[overlaps.a], b.ends[overlaps.b]) - np.repeat(
        text_starts, np.diff(link_offsets)
    )
    packed_pairs = a.ids[overlaps.a].astype(np.int64) << _ID_BITS | b.ids[overlaps.b]

    a_group_ids = np.empty(len(a.ids), np.int32)
    b_group_ids = np.empty(len(b.ids), np.int32)
    a_group_ids[overlaps.a], b_group_ids[overlaps.b] = overlaps.group, overlaps.group
    a_group_offsets = sizes_to_offsets(np.bincount(a_group_ids))
    b_group_offsets = sizes_to_offsets(np.bincount(b_group_ids))
    string_indices = np.empty(len(a.ids) + len(b.ids), np.int32)
    string_indices[np.arange(len(a.ids)) + b_group_offsets[a_group_ids]] = a.ids * len(
        _SEPARATORS
    )
    string_indices[np.arange(len(b.ids)) + a_group_offsets[1:][b_group_ids]] = (
        b.ids * len(_SEPARATORS)
    )
    text_offsets = a.bounds + b.bounds
    separator_indices = np.zeros(len(string_indices) + 1, np.int32)
    for separator, positions in (
        ("|", a_group_offsets[1:] + b_group_offsets[:-1]),
        (";", a_group_offsets + b_group_offsets),
        ("", text_offsets),
    ):
        separator_indices[positions] = _SEPARATORS.index(separator)
    return {
        "n_a": np.diff(a.bounds),
        "n_b": np.diff(b.bounds),
        "n_groups": np.diff(np.searchsorted(a_group_offsets, a.bounds)),
        "groups": concat_segments(
            id_strings.take(string_indices + separator_indices[1:]), text_offsets
        ).cast(pa.string()),
        "links": to_list_array(packed_pairs, link_offsets),
        "link_ends": to_list_array(link_ends.astype(np.int32), link_offsets),
    }


def _build_id_strings(vocabulary_size: int) -> pa.Array:
    """Build a lookup table of every token ID as a decimal string, suffixed with each separator."""
    ids = pa.array(np.repeat(np.arange(vocabulary_size), len(_SEPARATORS))).cast(
        pa.string()
    )
    separators = pa.array(_SEPARATORS).take(
        np.tile(np.arange(len(_SEPARATORS)), vocabulary_size)
    )
    return pc.binary_join_element_wise(ids, separators, "").cast(pa.large_string())
