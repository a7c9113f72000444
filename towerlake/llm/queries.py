"""Queries that run each operator with its production settings on a directory of Parquet tables.

The directory contains ``documents`` (doc_id, text, source), ``labels`` (doc_id, quality), ``embeddings`` (vec_id,
embedding, label) and ``conversations`` (conv_id, turn, role, text). Tokenizer files are loaded from ``TOKENIZER_DIR``.
Queries that can be expressed in SQL have a DuckDB equivalent in a file of the same name next to this module.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    crc32,
    lit,
    octet_length,
    sha2,
    size,
    when,
)

from towerlake.llm import (
    alignment,
    bpe,
    chat,
    context_mixing,
    curriculum,
    embeddings,
    exact_dedup,
    jaccard,
    licenses,
    quality,
    records,
    sharding,
)
from towerlake.llm.batches import select_texts
from towerlake.llm.pieces import tokenizer_path
from towerlake.sources.scratch import create_workspace

WORD_TOKENIZER = "word_bpe_49k.json"
BYTE_TOKENIZER = "byte_bpe_50k.json"
PIECE_TOKENIZER = "piece_bpe_32k.model"
EOS_TOKEN_ID = 2
NUM_SHARDS = 16


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the named Parquet table from ``data_dir``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def in_fold(n_folds: int, fold: int) -> Column:
    """Return whether a document is in the given fold, based on the CRC-32 of its ID cast to a string."""
    return coalesce(crc32(col("doc_id").cast("string")) % n_folds == fold, lit(False))


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licenses that each document names or quotes, with their positions."""
    return licenses.scan_licenses(read_table(spark, data_dir, "documents"))


def bpe_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode each document; return its token count and digests of the token IDs and decoded text."""
    tokenized_df = bpe.encode_and_decode(
        read_table(spark, data_dir, "documents"), tokenizer_path(WORD_TOKENIZER)
    )
    return tokenized_df.select(
        "doc_id",
        size("token_ids").cast("long").alias("n_tokens"),
        sha2(array_join(col("token_ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under context-mixing and word-count models, holding out 1 of 7 folds."""
    return context_mixing.score_texts(
        read_table(spark, data_dir, "documents"), held_out=in_fold(7, 2)
    )


def jaccard_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components of documents at a Jaccard similarity threshold of 0.9 on three-word shingles."""
    return jaccard.jaccard_join(
        read_table(spark, data_dir, "documents"), width=3, threshold=0.9
    )


def embedding_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components of same-label vectors at a cosine threshold of 0.93, and a representative for each."""
    return embeddings.near_duplicates(
        read_table(spark, data_dir, "embeddings"), threshold=0.93
    )


def formatted_chats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each conversation as ChatML, with any role repairs it needed."""
    return chat.format_chats(read_table(spark, data_dir, "conversations"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score and predicted label, holding out 1 of 5 folds from training."""
    docs_df = read_table(spark, data_dir, "documents")
    held_out = in_fold(5, 0)
    model = quality.train(
        docs_df.filter(~held_out), read_table(spark, data_dir, "labels")
    )
    scores_df = docs_df.select(
        "doc_id", held_out.alias("held_out"), quality.score(model).alias("score")
    )
    return scores_df.withColumn(
        "predicted", (col("score") >= quality.ACCEPT_QUANTILE).cast("int")
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word allocation for a curriculum with a budget of 150% of the corpus and up to two epochs."""
    return curriculum.plan_mix(
        read_table(spark, data_dir, "documents"), budget=1.5, max_epochs=2
    ).taken()


def token_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write documents as binary token ID records, then read them back and return their offsets, lengths and checksums."""
    workspace = create_workspace(spark, "records")
    workspace.remove_at_exit()
    docs_df = read_table(spark, data_dir, "documents")
    index = records.write_records(
        docs_df, workspace.path, tokenizer_path(BYTE_TOKENIZER), EOS_TOKEN_ID
    )
    return records.read_records(index, workspace.path).select(
        "doc_id",
        "start",
        (octet_length("ids") / 4).cast("long").alias("n_tokens"),
        crc32("ids").alias("ids_crc32"),
    )


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the canonical document among its exact duplicates, ignoring whitespace differences."""
    return exact_dedup.find_duplicate_groups(read_table(spark, data_dir, "documents"))


def token_alignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Align each document's byte-level and SentencePiece tokens, and report the corpus frequency of its links."""
    docs_df = read_table(spark, data_dir, "documents")
    aligned_df = alignment.align_tokenizations(
        docs_df, tokenizer_path(BYTE_TOKENIZER), tokenizer_path(PIECE_TOKENIZER)
    )
    digest = (
        when(col("n_groups") > 0, sha2("groups", 256))
        .otherwise("")
        .alias("groups_sha256")
    )
    base_cols = ["doc_id", "n_a", "n_b", "n_groups"]
    support_df = alignment.with_link_support(
        aligned_df.select(*base_cols, digest, "links")
    )
    return support_df.select(
        *base_cols, "n_links", "n_best", "count_sum", "groups_sha256"
    )


def byte_balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to sixteen shards balanced by byte size; return each one's shard, slot and text checksum."""
    docs_df = select_texts(read_table(spark, data_dir, "documents"))
    sized_df = docs_df.withColumns(
        {"size": sharding.stored_size_bytes(), "text_crc32": crc32("text")}
    )
    return sharding.assign_shards(sized_df, NUM_SHARDS).select(
        "doc_id",
        "size",
        "text_crc32",
        lit("bytes").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )
