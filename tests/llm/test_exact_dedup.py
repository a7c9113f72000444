import hashlib
import random
from collections import Counter

import duckdb
import pytest

from tests.llm.corpus import EDGE_CASE_TEXTS, documents, sort_rows, collect_sorted_rows
from towerlake.llm import exact_dedup, queries
from towerlake.queries.sql import load_sql


def test_query_matches_reference_sql(spark, data_dir):
    connection = duckdb.connect()
    connection.execute(
        f"CREATE VIEW documents AS SELECT * FROM '{data_dir}/documents.parquet'"
    )
    expected = connection.execute(load_sql(queries.exact_copies)).fetchall()
    assert collect_sorted_rows(queries.exact_copies(spark, data_dir)) == sort_rows(
        expected
    )


@pytest.mark.parametrize("counters", [1, 100])
def test_keeps_longest_text_and_breaks_ties_by_smallest_id(spark, counters):
    rows = [
        (5, "a b"),
        (4, "a\tb"),
        (3, "ab"),
        (2, "a b"),
        (1, "A b"),
        (6, None),
        (7, ""),
        (8, " "),
        (9, "🙂 "),
    ]
    docs = documents(
        spark,
        [
            *rows,
            (10, "🙂"),
            *((n, "flood") for n in range(20, 60)),
            (11, EDGE_CASE_TEXTS[-1]),
        ],
    )
    rows_by_id = {
        row.doc_id: row
        for row in exact_dedup.find_duplicate_groups(docs, counters).collect()
    }
    assert [rows_by_id[n].keep_id for n in range(1, 12)] == [
        1,
        2,
        4,
        4,
        4,
        8,
        8,
        8,
        9,
        9,
        11,
    ]
    assert (
        rows_by_id[59].keep_id,
        rows_by_id[59].group_size,
        rows_by_id[3].group_size,
    ) == (20, 40, 3)
    assert rows_by_id[6].text_sha256 == hashlib.sha256(b"").hexdigest()
    deduped_df = exact_dedup.drop_exact_duplicates(docs, counters)
    assert deduped_df.columns == docs.columns
    assert collect_sorted_rows(deduped_df) == collect_sorted_rows(
        docs.filter(docs.doc_id.isin([n for n, row in rows_by_id.items() if row.kept]))
    )


@pytest.mark.parametrize("counters", [1, 100])
def test_deduplicates_identical_rows_and_ranks_null_ids_last(spark, counters):
    docs = documents(spark, [(1, "x")] * 3 + [(None, "x"), (None, "y"), (None, "y")])
    assert collect_sorted_rows(
        exact_dedup.find_duplicate_groups(docs, counters).filter("kept"),
        "doc_id",
        "group_size",
    ) == [(1, 4), (None, 2)]
    assert collect_sorted_rows(
        exact_dedup.drop_exact_duplicates(docs, counters), "doc_id", "text"
    ) == [(1, "x"), (None, "y")]


@pytest.mark.parametrize("counters", [3, exact_dedup.NUM_COUNTERS])
def test_duplicate_groups_match_brute_force(spark, counters):
    def remove_whitespace(text):
        return "".join(char for char in text or "" if char not in " \t\n\v\f\r")

    rng = random.Random(counters)
    texts = [
        *EDGE_CASE_TEXTS,
        *("".join(rng.choices("ab  \t\n\v\f\r\xa0é", k=n % 7)) for n in range(400)),
    ]
    normalized_texts = list(map(remove_whitespace, texts))
    expected = []
    for doc_id, normalized in enumerate(normalized_texts):
        group_ids = [
            other_id
            for other_id, other_text in enumerate(normalized_texts)
            if other_text == normalized
        ]
        keep_id = min(
            group_ids, key=lambda other_id: (-len(texts[other_id] or ""), other_id)
        )
        expected.append(
            (
                doc_id,
                keep_id,
                len(group_ids),
                doc_id == keep_id,
                hashlib.sha256(normalized.encode()).hexdigest(),
            )
        )
    assert collect_sorted_rows(
        exact_dedup.find_duplicate_groups(documents(spark, enumerate(texts)), counters)
    ) == sort_rows(expected)


def test_frequent_digests_include_all_heavy_hitters(spark):
    values = [f"hot {n % 3}" if n % 5 < 2 else f"cold {n}" for n in range(3000)]
    digests = documents(spark, enumerate(values), partitions=7).selectExpr(
        "text AS text_sha256"
    )
    frequent_digests = {
        value
        for (value,) in exact_dedup.find_frequent_digests(digests, counters=8).collect()
    }
    assert len(frequent_digests) <= 8
    assert (
        frequent_digests
        >= {
            value for value, count in Counter(values).items() if count > len(values) / 9
        }
        != set()
    )


def test_handles_empty_input(spark):
    assert exact_dedup.find_duplicate_groups(documents(spark, [])).count() == 0
    assert exact_dedup.drop_exact_duplicates(documents(spark, [])).count() == 0
