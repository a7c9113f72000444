"""Small test corpora. All texts are synthetic, and the unusual ones are deliberate edge cases."""

import random
import re
from collections import defaultdict
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

SCHEMA = pa.schema({"doc_id": pa.int64(), "text": pa.string(), "source": pa.string()})
# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "score",
    "size",
    "row",
    "position",
    "winner",
    "fingerprint",
    "text_sha256",
    "document",
    "place",
    "node",
)
_SYLLABLES = ("ka", "lo", "mi", "ra", "ten", "us", "ve", "zor", "é", "ün", "the", "ing")


def generate_text(seed: int, n_words: int) -> str:
    rng = random.Random(seed)
    words = [
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(n_words)
    ]
    return " ".join(
        word + rng.choice(["", "", "", "", "", "", ",", ".", ".\n"]) for word in words
    )


EDGE_CASE_TEXTS = (
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "One  TWO",
    "It's 12,5 km  away   or　so\u0085 \x1c x",
    "ΟΔΟΣ İstanbul ǅ é ́a ß 漢字 かな 🙂🙂",
    "a  <|endoftext|>b <|startoftext|> <|ENDOFTEXT|>",
    "a" * 301 + " " + "!" * 64 + "\n\n  x\0y ",
    generate_text(0, 30_000),
)


def documents(
    spark: SparkSession, rows: Iterable[tuple], partitions: int = 3
) -> DataFrame:
    """Build a DataFrame from (doc_id, text) or (doc_id, text, source) rows, adding columns with conflicting names."""
    table = pa.Table.from_pylist(
        [dict(zip(SCHEMA.names, (*row, "web"))) for row in rows], SCHEMA
    )
    return (
        spark.createDataFrame(table)
        .repartition(partitions)
        .withColumns({name: lit("extra") for name in CONFLICTING_COLUMNS})
    )


def split_words(text: str | None) -> list[str]:
    return re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )


def reference_connected_components(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    neighbours = defaultdict(set)
    component_by_node = {}
    for a, b in edges:
        neighbours[a].add(b)
        neighbours[b].add(a)
    for start in sorted(nodes):
        stack = [start]
        while stack:
            if (node := stack.pop()) not in component_by_node:
                component_by_node[node] = start
                stack.extend(neighbours[node])
    return component_by_node


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    return sort_rows(tuple(row) for row in df.select(*columns or df.columns).collect())


def sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    return sorted(rows, key=repr)
