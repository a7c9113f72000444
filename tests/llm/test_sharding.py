import zlib
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, lit

from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_TEXTS,
    documents,
    sort_rows,
    generate_text,
    collect_sorted_rows,
)
from towerlake.llm import queries, sharding

pytestmark = pytest.mark.usefixtures("many_partitions")

ROWS = [
    (doc_id, generate_text(doc_id, 1 + doc_id % 9)) for doc_id in range(-1000, 2000)
]


def size_of(text):
    return len((text or "").encode()) + 1


def bytes_per_shard(assignments):
    totals = Counter()
    for shard, _, _, text in assignments:
        totals[shard] += size_of(text)
    return totals


def assign_and_check_shards(spark, rows, n_shards, **options):
    """Return sorted (shard, slot, doc_id, text) tuples, asserting that no rows are lost and slots are contiguous."""
    assigned_df = sharding.assign_shards(documents(spark, rows), n_shards, **options)
    assignments = sorted(
        collect_sorted_rows(assigned_df, "shard", "slot", "doc_id", "text"),
        key=lambda row: row[:2],
    )
    assert sort_rows(row[2:] for row in assignments) == sort_rows(rows)
    counts = sorted(Counter(shard for shard, *_ in assignments).items())
    assert [row[:2] for row in assignments] == [
        (shard, slot) for shard, count in counts for slot in range(count)
    ]
    assert all(0 <= shard < n_shards for shard, _ in counts)
    return assignments


def test_zero_tolerance_boundaries_match_full_sort(spark):
    # These heavily skewed keys require several passes to refine the boundaries.
    rows = [(doc_id**5, text) for doc_id, text in ROWS] + [
        (-(2**63), "least"),
        (2**63 - 1, "greatest"),
    ]
    assignments = assign_and_check_shards(
        spark, rows, 3, keys=[col("doc_id")], tolerance=0
    )
    assert [row[2:] for row in assignments] == sorted(rows)
    cumulative_bytes = [0]
    for _, text in sorted(rows):
        cumulative_bytes.append(cumulative_bytes[-1] + size_of(text))
    boundaries = [
        min(
            cumulative_bytes, key=lambda size: abs(size - cumulative_bytes[-1] * i // 3)
        )
        for i in range(4)
    ]
    assert bytes_per_shard(assignments) == {
        shard: boundaries[shard + 1] - boundaries[shard] for shard in range(3)
    }


def test_splits_hot_key_across_shards_and_keeps_small_groups_together(spark):
    rows = [
        (
            doc_id,
            "the same text again" if doc_id % 3 == 0 else generate_text(doc_id // 6, 4),
        )
        for doc_id in range(3000)
    ]
    assignments = assign_and_check_shards(spark, rows, 16, tolerance=0.05)
    totals = bytes_per_shard(assignments)
    shards_by_text = defaultdict(set)
    assert all(
        abs(totals[shard] / (totals.total() / 16) - 1) <= 0.05 for shard in range(16)
    )
    for shard, _, _, text in assignments:
        shards_by_text[text].add(shard)
    assert [text for text, shards in shards_by_text.items() if len(shards) > 1] == [
        "the same text again"
    ]


def test_assigns_slots_to_edge_case_and_duplicate_rows(spark):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, "no id"),
        (None, None),
        *[(3, "one")] * 50,
    ]
    assignments = assign_and_check_shards(spark, rows, 5)
    assert len({shard for shard, _, *row in assignments if row == [3, "one"]}) == 1


@pytest.mark.parametrize(
    ("rows", "n_shards"), [([], 4), ([(1, "a")], 4), (ROWS[:40], 1)]
)
def test_handles_fewer_rows_than_shards_and_single_shard(spark, rows, n_shards):
    assign_and_check_shards(spark, rows, n_shards)


def test_result_is_independent_of_input_partitioning(spark):
    single_partition_df, multi_partition_df = (
        sharding.assign_shards(documents(spark, ROWS, partitions), 3)
        for partitions in (1, 7)
    )
    assert collect_sorted_rows(single_partition_df) == collect_sorted_rows(
        multi_partition_df
    )


def test_preserves_columns_and_shuffles_once_without_python_udfs(spark, tmp_path):
    extra_columns = {
        name: lit("extra") for name in ("key", "part", "cell", "shard", "slot")
    }
    documents(spark, ROWS).withColumns(extra_columns).write.parquet(
        str(tmp_path / "docs")
    )
    assigned_df = sharding.assign_shards(spark.read.parquet(str(tmp_path / "docs")), 3)
    plan = assigned_df._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1
    assert "Python" not in plan and "Arrow" not in plan
    assert set(
        collect_sorted_rows(assigned_df, "key", "part", "cell", *CONFLICTING_COLUMNS)
    ) == {("extra",) * (3 + len(CONFLICTING_COLUMNS))}


def test_shard_files_are_written_in_slot_order(spark, tmp_path):
    sharding.write_shards(
        sharding.assign_shards(documents(spark, ROWS), 2), str(tmp_path / "shards")
    )
    files_per_shard = [
        sorted((tmp_path / "shards" / f"shard={shard}").glob("part-*"))
        for shard in range(2)
    ]
    slots_per_shard = [
        [slot for file in files for slot in pq.read_table(file)["slot"].to_pylist()]
        for files in files_per_shard
    ]
    assert all(len(files) > 1 for files in files_per_shard)
    assert all(slots == list(range(len(slots))) for slots in slots_per_shard) and sum(
        map(len, slots_per_shard)
    ) == len(ROWS)


def test_query_returns_metadata_for_every_document(spark, data_dir):
    docs = collect_sorted_rows(
        queries.read_table(spark, data_dir, "documents"), "doc_id", "text"
    )
    result_df = queries.byte_balanced_shards(spark, data_dir)
    assert collect_sorted_rows(
        result_df, "doc_id", "size", "text_crc32", "law", "grown_shard"
    ) == sort_rows(
        (doc_id, size_of(text), zlib.crc32((text or "").encode()), "bytes", None)
        for doc_id, text in docs
    )
    sizes = [size_of(text) for _, text in docs]
    assert all(
        abs(size - sum(sizes) / 16) <= max(sizes)
        for _, size in result_df.groupBy("shard").sum("size").collect()
    )


def test_rejects_invalid_shard_count(spark):
    with pytest.raises(ValueError, match="n_shards"):
        sharding.assign_shards(documents(spark, []), 0)
