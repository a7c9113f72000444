"""Exact deduplication that resolves hot keys before the shuffle to avoid skew.

Misra-Gries summaries find every digest that accounts for more than ``1 / (counters + 1)`` of the rows. A second pass
counts those candidates exactly and selects the row to keep for each. The result is broadcast, so their duplicates are
resolved without a shuffle. The remaining digests are infrequent and go through a regular shuffle.

Texts are duplicates if they are identical after removing all ASCII whitespace; null is treated as empty. The text with
the most code points is kept, with ties broken by the smallest ``doc_id`` (nulls last). Exactly one row per group is
kept, even if rows are identical. Texts are never truncated, other columns do not affect the comparison, and empty input
produces an empty result.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    char_length,
    col,
    count,
    desc,
    monotonically_increasing_id,
    regexp_replace,
    row_number,
    sha2,
    struct,
)

from towerlake.llm.batches import WHITESPACE, text_or_empty
from towerlake.sources.scratch import materialize

NUM_COUNTERS = 10_000


def find_duplicate_groups(docs: DataFrame, counters: int = NUM_COUNTERS) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` for each document.

    Args:
        counters: Size of each Misra-Gries summary, which also caps the number of hot keys that are broadcast.
    """
    digests = _materialize_digests(docs)
    hot_keys = broadcast(_resolve_hot_keys(digests, counters))
    digest_window = Window.partitionBy("text_sha256")
    hot_rows = digests.join(hot_keys, "text_sha256")
    remaining_rows = digests.join(hot_keys, "text_sha256", "left_anti").withColumns(
        {
            "winner": F.min(_dedup_sort_key()).over(digest_window),
            "group_size": count("*").over(digest_window),
        }
    )
    return hot_rows.unionByName(remaining_rows).select(
        "doc_id",
        col("winner.doc_id").alias("keep_id"),
        "group_size",
        (col("row") == col("winner.row")).alias("kept"),
        "text_sha256",
    )


def drop_exact_duplicates(docs: DataFrame, counters: int = NUM_COUNTERS) -> DataFrame:
    """Return one row per duplicate group, with all columns unchanged."""
    hot_keys = broadcast(_resolve_hot_keys(_materialize_digests(docs), counters))
    rows = docs.select(*_dedup_columns(), struct("*").alias("document")).join(
        hot_keys, "text_sha256", "left"
    )
    is_winner = col("doc_id").eqNullSafe(col("winner.doc_id")) & (
        col("shortness") == col("winner.shortness")
    )
    dedup_window = Window.partitionBy("text_sha256").orderBy(
        "shortness", col("doc_id").asc_nulls_last()
    )
    candidates = rows.filter(col("winner").isNull() | is_winner)
    return (
        candidates.withColumn("place", row_number().over(dedup_window))
        .filter("place = 1")
        .select("document.*")
    )


def find_frequent_digests(digests: DataFrame, counters: int) -> DataFrame:
    """Return up to ``counters`` ``text_sha256`` values, including all with a frequency above ``1 / (counters + 1)``."""
    summaries = digests.select("text_sha256").mapInArrow(
        partial(_misra_gries_summary, counters=counters),
        "text_sha256 string, weight long",
    )
    merged = summaries.groupBy("text_sha256").agg(F.sum("weight").alias("weight"))
    return (
        merged.orderBy(desc("weight"), "text_sha256")
        .limit(counters)
        .select("text_sha256")
    )


def _misra_gries_summary(
    batches: Iterator[pa.RecordBatch], counters: int
) -> Iterator[pa.RecordBatch]:
    """Build a Misra-Gries summary: merge each batch, then subtract the largest count outside the top ``counters``."""
    summary = pa.schema(
        {"text_sha256": pa.string(), "weight": pa.int64()}
    ).empty_table()
    for batch in batches:
        batch_weights = pa.table(
            [batch[0], np.ones(len(batch), np.int64)], schema=summary.schema
        )
        totals = pa.concat_tables([summary, batch_weights]).group_by(
            "text_sha256", use_threads=False
        )
        totals = totals.aggregate([("weight", "sum")])
        weights = totals["weight_sum"].to_numpy()
        if len(weights) > counters:
            weights = weights - np.partition(weights, -counters - 1)[-counters - 1]
        summary = pa.table(
            [totals["text_sha256"], weights], schema=summary.schema
        ).filter(pc.field("weight") > 0)
    yield from summary.to_batches()


def _resolve_hot_keys(digests: DataFrame, counters: int) -> DataFrame:
    candidates = digests.join(
        broadcast(find_frequent_digests(digests, counters)), "text_sha256", "left_semi"
    )
    groups = candidates.groupBy("text_sha256").agg(
        F.min(_dedup_sort_key()).alias("winner"), count("*").alias("group_size")
    )
    return materialize(groups.filter("group_size > 1"))


def _materialize_digests(docs: DataFrame) -> DataFrame:
    """Materialize the digests so that the ``row`` id, which distinguishes identical rows, is stable across reads."""
    return materialize(
        docs.select(*_dedup_columns(), monotonically_increasing_id().alias("row"))
    )


def _dedup_columns() -> list[Column]:
    digest = sha2(regexp_replace(text_or_empty(), f"[{WHITESPACE}]+", ""), 256)
    return [
        col("doc_id"),
        digest.alias("text_sha256"),
        (-char_length(text_or_empty())).alias("shortness"),
    ]


def _dedup_sort_key() -> Column:
    """Return the sort key within a duplicate group; the row with the smallest key is kept."""
    return struct("shortness", col("doc_id").isNull().alias("unnamed"), "doc_id", "row")
