"""A word-level unigram model with add-one smoothing, used as the baseline for language model scores.

All words are counted. The most frequent are looked up in a broadcast table and only the rest are joined, which avoids
shuffling frequent words once per document.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    floor,
    lit,
    log10,
    log2,
    octet_length,
    when,
)

from towerlake.llm.batches import (
    sizes_to_offsets,
    split_batches,
    to_list_array,
    sum_segments,
    select_texts,
    tokenize_words,
)
from towerlake.sources.scratch import materialize

# Limits on the number of broadcast words and the byte length of each.
MAX_COMMON_WORDS = 400_000
MAX_COMMON_WORD_BYTES = 32
_COUNT_CHUNK_BYTES = 16 << 20


@dataclass(frozen=True)
class UnigramModel:
    """The count ``n`` of each ``word`` in the training texts, including one end-of-text token per text."""

    counts: DataFrame
    n_texts: int
    n_tokens: int
    n_distinct: int


def count_words(docs: DataFrame) -> UnigramModel:
    """Count words across all documents, splitting on ASCII whitespace and lowercasing A-Z."""
    partial_counts = (
        select_texts(docs)
        .select("text")
        .mapInArrow(_count_words_in_batches, "word string, n long")
    )
    counts = materialize(partial_counts.groupBy("word").agg(F.sum("n").alias("n")))
    end_token_count = F.sum(when(col("word") == "", col("n")))
    n_texts, n_tokens, n_distinct = counts.agg(
        end_token_count, F.sum("n"), count("*")
    ).first()
    return UnigramModel(counts, n_texts or 0, n_tokens or 0, n_distinct)


def select_most_frequent(counts: DataFrame, limit: int) -> DataFrame:
    """Return up to ``limit`` rows with the highest ``n``, selecting whole frequency buckets to avoid sorting rows."""
    histogram = sorted(
        counts.groupBy(floor(log2("n") * 4).alias("band")).count().collect(),
        reverse=True,
    )
    n_buckets = int(
        np.searchsorted(
            np.cumsum([n_rows for _, n_rows in histogram]), limit, side="right"
        )
    )
    return counts.filter(
        floor(log2("n") * 4).isin([bucket for bucket, _ in histogram[:n_buckets]])
    )


def broadcast_common_words(
    model: UnigramModel, limit: int = MAX_COMMON_WORDS
) -> Broadcast:
    """Broadcast the counts of up to ``limit`` common words and the end-of-text token for `compute_partial_scores`."""
    short_words = model.counts.filter(
        (octet_length("word") <= MAX_COMMON_WORD_BYTES) & (col("word") != "")
    )
    common_words = select_most_frequent(short_words, limit).toArrow()
    return model.counts.sparkSession.sparkContext.broadcast(
        (common_words.combine_chunks(), model.n_texts)
    )


def compute_partial_scores(texts: pa.Array, common_words: Broadcast) -> dict:
    """Compute per-text ``n_tokens``, plus ``n_known`` and ``log_counts`` for common words. Others go in ``rare``."""
    lookup_table, n_texts = common_words.value
    words = tokenize_words(texts)
    vocab_indices = (
        pc.index_in(lookup_table["word"], value_set=words.vocabulary)
        .fill_null(-1)
        .to_numpy()
    )
    counts = np.zeros(len(words.vocabulary) + 1)
    counts[vocab_indices] = lookup_table["n"].to_numpy()
    is_rare = (counts == 0)[words.codes]
    rare_offsets = sizes_to_offsets(is_rare)[words.bounds]
    return {
        "n_tokens": np.diff(words.bounds) + 1,
        "n_known": np.diff(words.bounds) - np.diff(rare_offsets) + (n_texts > 0),
        "log_counts": sum_segments(np.log10(counts + 1)[words.codes], words.bounds)
        + np.log10(n_texts + 1),
        "rare": to_list_array(
            words.vocabulary.take(words.codes[is_rare]), rare_offsets
        ),
    }


def finalize_scores(partial_scores: DataFrame, model: UnigramModel) -> DataFrame:
    """Join in the rare word counts and add ``base_score``, the sum of log10((c + 1) / (N + V + 1)).

    Args:
        partial_scores: Materialized output of `compute_partial_scores`, with an additional unique ``row`` column.
    """
    rare_counts = partial_scores.select("row", explode("rare").alias("word")).join(
        model.counts, "word"
    )
    # Use decimals so that the sum does not depend on aggregation order.
    log_count = log10(col("n") + 1).cast("decimal(18,14)")
    rare_totals = rare_counts.groupBy("row").agg(
        count("*").alias("rare_known"),
        F.sum(log_count).cast("double").alias("rare_logs"),
    )
    log_denominator = log10(lit(model.n_tokens + model.n_distinct + 1))
    score_cols = {
        "n_known": col("n_known") + coalesce("rare_known", lit(0)),
        "train_tokens": lit(model.n_tokens).cast("long"),
        "base_score": col("log_counts")
        + coalesce("rare_logs", lit(0.0))
        - col("n_tokens") * log_denominator,
    }
    scored = (
        partial_scores.drop("rare")
        .join(rare_totals, "row", "left")
        .withColumns(score_cols)
    )
    return scored.drop("rare_known", "rare_logs", "log_counts")


def _count_words_in_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield word counts per chunk. The end-of-text token is the empty string, which never occurs as a word."""
    for chunk in split_batches(batches, _COUNT_CHUNK_BYTES):
        words = tokenize_words(chunk["text"])
        counts = np.append(
            np.bincount(words.codes, minlength=len(words.vocabulary)), len(chunk)
        )
        tokens = pa.concat_arrays(
            [words.vocabulary, pa.array([""], words.vocabulary.type)]
        )
        yield pa.record_batch({"word": tokens, "n": counts})
