"""Tests for partition overwrites, merges and cleanup of unused files."""

import shutil
from concurrent.futures import ThreadPoolExecutor
from datetime import timedelta
from pathlib import Path

import duckdb
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, raise_error

from tests.builders import BASE_DATE, day
from tests.compare import assert_rows_equal, collect_sorted_rows
from tests.spying import parquet_writes
from towerlake import ConflictError, MissingBatchError
from towerlake.sources import scratch, tables
from towerlake.sources.folders import Folder
from towerlake.sources.tables import ExternalTable, PartitionedTable

SCHEMA = "key int, value int, processing_date date"
NO_GRACE_PERIOD = timedelta(0)


@pytest.fixture
def table(spark, tmp_path):
    return PartitionedTable(Folder(spark, str(tmp_path / "a table")), SCHEMA)


@pytest.fixture
def frame(spark):
    return lambda *rows: scratch.create_small_df(spark, rows, SCHEMA)


def keep_greatest(stored, changes):
    return (
        stored.unionByName(changes)
        .groupBy("processing_date", "key")
        .agg(F.max("value").alias("value"))
    )


def test_new_table_is_empty(table):
    assert table.partitions() == []
    assert table.read().collect() == []


def test_replace_overwrites_only_given_partitions_and_clears_those_without_rows(
    table, frame
):
    table.replace(
        frame((1, 1, BASE_DATE), (2, 2, day(1)), (3, 3, day(2))),
        [BASE_DATE, day(1), day(2)],
    )
    table.replace(frame((4, 4, BASE_DATE), (5, 5, day(2))), [BASE_DATE, day(1)])
    assert_rows_equal(table.read(), [(4, 4, BASE_DATE), (3, 3, day(2))])
    assert table.row_counts([BASE_DATE, day(1)]) == {BASE_DATE: 1, day(1): 0}
    table.replace(frame((6, 6, day(1))), [day(1)])
    assert_rows_equal(table.read([day(1)]), [(6, 6, day(1))])


def test_current_paths_are_readable_as_plain_parquet(spark, table, frame):
    table.replace(frame((1, 1, BASE_DATE)), [BASE_DATE, day(1)])
    table.merge(frame((1, 2, BASE_DATE)), keep_greatest)
    relation = duckdb.read_parquet(
        [f"{path}/*.parquet" for path in table.paths()], hive_partitioning=True
    )
    assert relation.select("key, value, processing_date").fetchall() == [
        (1, 2, BASE_DATE)
    ]
    with pytest.raises(Exception, match="UNABLE_TO_INFER_SCHEMA"):
        spark.read.parquet(table.location)


def test_read_allows_empty_batch_but_raises_on_missing_batch(table, frame):
    table.replace(frame(), [BASE_DATE])
    assert table.read([BASE_DATE]).collect() == []
    with pytest.raises(MissingBatchError, match=str(day(1))):
        table.read([BASE_DATE, day(1)])
    with pytest.raises(MissingBatchError, match=str(day(1))):
        ExternalTable(frame((1, 1, BASE_DATE))).read([BASE_DATE, day(1)])


def test_failed_write_preserves_existing_rows(table, frame):
    table.replace(frame((1, 1, BASE_DATE)), [BASE_DATE])
    failing_df = (
        frame((2, 2, BASE_DATE))
        .repartition(1)
        .withColumn("value", raise_error(lit("lost")).cast("int"))
    )
    with pytest.raises(Exception, match="lost"):
        table.replace(failing_df, [BASE_DATE])
    assert_rows_equal(table.read(), [(1, 1, BASE_DATE)])
    assert table.versions.unused(NO_GRACE_PERIOD) == []


def test_merge_rewrites_only_affected_partitions(table, frame):
    table.merge(frame((1, 1, BASE_DATE), (2, 2, day(1))), keep_greatest)
    unaffected_files = table.read([day(1)]).inputFiles()
    table.merge(
        frame((1, 5, BASE_DATE), (3, 3, BASE_DATE), (4, 4, day(2))), keep_greatest
    )
    assert_rows_equal(
        table.read(),
        [(1, 5, BASE_DATE), (3, 3, BASE_DATE), (2, 2, day(1)), (4, 4, day(2))],
    )
    assert table.read([day(1)]).inputFiles() == unaffected_files


@pytest.mark.parametrize(
    "is_renamed", [False, True], ids=["before the rename", "after the rename"]
)
def test_merge_is_atomic_when_commit_fails(table, frame, monkeypatch, is_renamed):
    stored = [(1, 1, BASE_DATE), (1, 1, day(1))]
    changes = [(2, 2, BASE_DATE), (2, 2, day(1))]
    real_move = Folder.move
    table.merge(frame(*stored), keep_greatest)

    def failing_move(*args):
        if is_renamed:
            real_move(*args)
        raise ConnectionError

    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(Folder, "move", failing_move)
        table.merge(frame(*changes), keep_greatest)
    table.versions.remove_unused(NO_GRACE_PERIOD)
    assert_rows_equal(table.read(), stored + changes * is_renamed)

    table.merge(frame(*changes), keep_greatest)
    table.merge(frame((3, 3, BASE_DATE)), keep_greatest)
    assert_rows_equal(table.read(), [*stored, *changes, (3, 3, BASE_DATE)])


def test_merge_writes_each_row_once(table, frame):
    table.merge(
        frame((1, 1, BASE_DATE), (2, 2, BASE_DATE), (9, 9, day(1))), keep_greatest
    )
    with parquet_writes() as writes:
        table.merge(frame((1, 5, BASE_DATE), (3, 3, BASE_DATE)), keep_greatest)
    assert [write.rows for write in writes] == [3]


def test_rewrite_commits_the_verified_files(table, frame):
    verified_files = []
    table.replace(frame((1, 1, BASE_DATE)), [BASE_DATE])
    table.rewrite(
        [BASE_DATE],
        lambda df: df.union(df),
        verify=lambda _, new: verified_files.extend(new.inputFiles()),
    )
    assert verified_files and table.read().inputFiles() == verified_files


def test_rewrite_conflicts_with_concurrent_append_to_same_partition(table, frame):
    other_writer = PartitionedTable(table.folder, SCHEMA)
    table.replace(frame((1, 1, BASE_DATE)), [BASE_DATE])
    table.rewrite(
        [BASE_DATE],
        lambda df: df,
        verify=lambda *_: other_writer.append(frame((2, 2, day(1)))),
    )
    with pytest.raises(ConflictError):
        table.rewrite(
            [BASE_DATE],
            lambda df: df,
            verify=lambda *_: other_writer.append(frame((3, 3, BASE_DATE))),
        )
    with pytest.raises(ConflictError):
        table.versions.commit(table.versions.current())
    assert_rows_equal(
        table.read(), [(1, 1, BASE_DATE), (2, 2, day(1)), (3, 3, BASE_DATE)]
    )


def test_readers_see_consistent_snapshots_during_concurrent_replace(table, frame):
    def make_rows(value):
        return [(key, value, day(key % 3)) for key in range(6)]

    def replace_repeatedly():
        for value in range(1, 6):
            table.replace(frame(*make_rows(value)), map(day, range(3)))

    table.replace(frame(*make_rows(0)), map(day, range(3)))
    initial_snapshot_df = table.read()
    seen_values = set()
    with ThreadPoolExecutor(1) as pool:
        writer = pool.submit(replace_repeatedly)
        while not writer.done():
            rows = collect_sorted_rows(PartitionedTable(table.folder, SCHEMA).read())
            assert rows == make_rows(rows[0][1])
            seen_values.add(rows[0][1])
    writer.result()
    assert len(seen_values) > 1
    assert_rows_equal(initial_snapshot_df, make_rows(0))


def test_cleanup_removes_own_superseded_and_uncommitted_files_after_grace_period(
    table, frame
):
    table.replace(frame((1, 1, BASE_DATE), (2, 2, day(1))), [BASE_DATE, day(1)])
    superseded_path, active_path = table.paths()
    table.replace(frame((3, 3, BASE_DATE)), [BASE_DATE])
    uncommitted_path = table.stage(frame((4, 4, BASE_DATE))).folder.path
    assert table.versions.unused() == []
    unused_paths = table.versions.unused(NO_GRACE_PERIOD)
    assert set(unused_paths) == {
        superseded_path,
        uncommitted_path,
        f"{table.location}/_manifests/{1:012d}.json",
    }

    assert table.versions.remove_unused(NO_GRACE_PERIOD) == []
    assert not any(Path(path).exists() for path in unused_paths) and table.paths(
        [day(1)]
    ) == [active_path]
    assert_rows_equal(table.read(), [(3, 3, BASE_DATE), (2, 2, day(1))])


def test_cleanup_lists_but_does_not_remove_files_from_other_processes(
    spark, table, frame, tmp_path
):
    for value in (1, 2):
        table.replace(frame((1, value, BASE_DATE)), [BASE_DATE])
    copied_table = PartitionedTable(
        Folder(spark, shutil.copytree(table.location, tmp_path / "copy")), SCHEMA
    )
    remaining_paths = copied_table.versions.remove_unused(NO_GRACE_PERIOD)
    assert len(remaining_paths) == 2 and all(
        Path(path).exists() for path in remaining_paths
    )
    assert_rows_equal(copied_table.read(), [(1, 2, BASE_DATE)])


@pytest.mark.parametrize(
    "observed",
    [tables.OBSERVED_PARTITIONS, 0],
    ids=["during the write", "from the footers"],
)
def test_rows_are_counted_per_partition(table, frame, monkeypatch, observed):
    monkeypatch.setattr(tables, "OBSERVED_PARTITIONS", observed)
    table.replace(
        frame(*((key, 0, day(key % 4 // 3)) for key in range(40))).repartition(5),
        map(day, range(3)),
    )
    assert table.row_counts(map(day, range(3))) == {
        BASE_DATE: 30,
        day(1): 10,
        day(2): 0,
    }
    table.append(frame((1, 1, BASE_DATE)))
    assert table.row_counts([BASE_DATE]) == {BASE_DATE: 31}


def test_rows_are_counted_after_write_when_observed_metrics_time_out(
    table, frame, monkeypatch
):
    monkeypatch.setattr(scratch, "OBSERVATION_SECONDS", 0)
    table.replace(frame((1, 5, BASE_DATE), (2, 7, BASE_DATE)), [BASE_DATE])
    assert table.row_counts([BASE_DATE]) == {BASE_DATE: 2}
    assert scratch.materialize_and_count(table.read(), col("value"))[1] == 12


def test_intermediate_tables_use_shared_folder_and_are_deleted_on_context_exit(
    spark, frame
):
    with scratch.intermediate_tables():
        materialized_df = scratch.materialize(
            frame((1, 2, BASE_DATE), (3, 4, BASE_DATE))
        )
        file_path = Path(materialized_df.inputFiles()[0].removeprefix("file://"))
        assert_rows_equal(materialized_df, [(1, 2, BASE_DATE), (3, 4, BASE_DATE)])
        assert file_path.is_relative_to(
            scratch.get_shared_folder(spark).path.removeprefix("file:")
        )
        assert file_path.exists()
    assert not file_path.exists()
