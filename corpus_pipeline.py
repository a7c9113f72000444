"""Pipeline from raw documents to token ids in training order: filter, deduplicate, mix and encode.

Each stage consumes the full output of the previous stage. All stages except the last return the document columns and
pass any extra columns through unchanged. See each operator's module for how it handles nulls, empty and long texts,
duplicate rows and empty tables.
"""

from pyspark.sql import DataFrame, SparkSession

from towerlake.llm import bpe, curriculum, exact_dedup, jaccard, quality
from towerlake.llm.offsets import with_row_index
from towerlake.llm.pieces import tokenizer_path
from towerlake.llm.queries import WORD_TOKENIZER, read_table
from towerlake.sources.scratch import materialize, materialized


def keep_good(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Train a classifier on the quality labels in ``data_dir`` and drop the documents it rejects."""
    return quality.filter_accepted(
        docs, quality.train(docs, read_table(spark, data_dir, "labels"))
    )


def drop_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Deduplicate documents by text, ignoring differences in whitespace."""
    return exact_dedup.drop_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the first document of each near-duplicate cluster (Jaccard threshold 0.8 on five-word shingles)."""
    return jaccard.drop_near_duplicates(docs, width=5, threshold=0.8)


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Upsample or downsample each source to its target share and sort the documents into training order."""
    return curriculum.plan_mix(docs).arrange(docs)


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Return each document's ``position`` in training order, its ``token_ids`` and the text ``decoded`` from them."""
    return bpe.encode_and_decode(
        with_row_index(docs, "position"), tokenizer_path(WORD_TOKENIZER), ["position"]
    )


STAGES = [
    ("quality", keep_good),
    ("exact_dedup", drop_copies),
    ("near_dedup", drop_near_copies),
    ("mix", mix_sources),
    ("bpe", encode),
]


@materialized
def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all stages on the documents in ``data_dir``, materializing each result as Parquet for the next stage.

    Only the final output is retained. Sort it by ``position`` to get the rows in training order.
    """
    docs, (*intermediate_stages, (_, final_stage)) = (
        read_table(spark, data_dir, "documents"),
        STAGES,
    )
    for _, stage in intermediate_stages:
        docs = materialize(stage(spark, docs, data_dir))
    return final_stage(spark, docs, data_dir)
