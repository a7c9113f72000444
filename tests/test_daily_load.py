"""Tests for the daily load, from files on disk to stored tables. The invalid input files are synthetic."""

from dataclasses import replace
from datetime import timedelta

import pytest

from tests.builders import BASE_DATE, HEADER, at, day, make_bronze_df, write_daily_file
from tests.compare import assert_rows_equal, collect_sorted_rows
from tests.spying import parquet_writes
from towerlake import Landing
from towerlake.errors import LoadError, MissingBatchError, MissingColumnsError
from towerlake.operators import bronze
from towerlake.plans import compaction, stages
from towerlake.sources.scratch import create_small_df
from towerlake.sources.tables import ExternalTable

GOOD, EXTRA, HEADER_ONLY, NO_VOLUMES, BAD_SCHEMA, EMPTY, MISSING = map(day, range(7))
LOADABLE_DAYS = [GOOD, EXTRA, HEADER_ONLY, NO_VOLUMES]


@pytest.fixture(scope="module")
def landing(spark, tmp_path_factory):
    source_dir = tmp_path_factory.mktemp("source")
    write_daily_file(
        source_dir,
        GOOD,
        f"1,North,{at()},-70,1024",
        f"1,North,{at()},-60,5",
        f"2,South,{at()},99,1",
        f"3,x,{at()},-80,",
    )
    write_daily_file(
        source_dir, EXTRA, f"1,north,{at(1)},-70,2,4.10", header=f"{HEADER},firmware"
    )
    write_daily_file(source_dir, HEADER_ONLY)
    write_daily_file(source_dir, NO_VOLUMES, f"1,North,{at(3)},-70,NA")
    write_daily_file(
        source_dir,
        BAD_SCHEMA,
        f"1,{at(4)},3",
        header="tower_id,timestamp,data_volume_mb",
    )
    write_daily_file(source_dir, EMPTY).write_bytes(b"")
    return Landing.from_folder(spark, str(source_dir))


def read_table_rows(lake, dates=None):
    tables = (
        lake.bronze,
        lake.silver,
        lake.quarantine,
        lake.quality_reports,
        lake.gold_hourly,
        lake.gold_daily,
    )
    return [
        collect_sorted_rows(table.read(dates)) for table in (*tables, lake.load_checks)
    ]


def list_data_files(lake, dates):
    return [
        sorted(table.read(dates).inputFiles())
        for table in (lake.bronze, lake.silver, lake.gold_hourly)
    ]


def test_stages_raise_on_missing_batch(lake):
    for stage in (
        stages.build_silver,
        stages.build_gold_hourly,
        stages.build_gold_daily,
    ):
        with pytest.raises(MissingBatchError, match=str(BASE_DATE)):
            stage(lake, [BASE_DATE])


def test_build_silver_error_lists_all_missing_columns(spark, lake):
    bronze_df = (
        make_bronze_df(spark, [(BASE_DATE, 1, "North", at(), -70, 1)])
        .drop("timestamp")
        .withColumnRenamed("region", "Region")
    )
    with pytest.raises(MissingColumnsError, match="lacks region, timestamp"):
        stages.build_silver(lake, [BASE_DATE], source=ExternalTable(bronze_df))
    stages.ingest_rows(lake, bronze_df)
    with pytest.raises(MissingColumnsError, match="lacks region, timestamp"):
        stages.build_silver(lake, [BASE_DATE])
    assert_rows_equal(
        lake.bronze.read().select("extra_columns"), [([("Region", "North")],)]
    )


def test_unordered_input_writes_one_file_per_small_batch(spark, lake):
    rows = [(day(n % 3), n, "N", at(), -70, n % 2 - 1) for n in range(300)]
    bronze_df = make_bronze_df(spark, rows).repartition(8)
    stages.ingest_rows(lake, bronze_df)
    stages.build_silver(lake, lake.bronze.partitions(), source=ExternalTable(bronze_df))
    assert [
        len(table.read().inputFiles())
        for table in (lake.bronze, lake.silver, lake.quarantine)
    ] == [3, 3, 3]


def test_compaction_preserves_rows_and_tolerates_publish_failure(
    spark, lake, monkeypatch
):
    for start_order in (1, 10, 20):
        lake.bronze.append(
            bronze.to_bronze_schema(
                make_bronze_df(
                    spark,
                    [(day(n), n, None, "x", -70, 1) for n in range(3)],
                    start_order,
                )
            )
        )
    original_rows = collect_sorted_rows(lake.bronze.read())
    uncompacted_files = lake.bronze.read([day(2)]).inputFiles()
    with monkeypatch.context() as patch, pytest.raises(LoadError, match="differ"):
        patch.setattr(compaction, "per_day", lambda df: df.limit(1))
        compaction.compact(lake.bronze, [BASE_DATE, day(1)])
    assert not [path for path in lake.unused(timedelta(0)) if "write=" in path]
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(lake.bronze, "publish", lambda *_, **__: 1 / 0)
        compaction.compact(lake.bronze, [BASE_DATE])
    assert collect_sorted_rows(lake.bronze.read()) == original_rows
    with parquet_writes() as writes:
        assert compaction.compact(lake.bronze, [BASE_DATE, day(1)]) == [
            BASE_DATE,
            day(1),
        ]
    assert [write.rows for write in writes] == [6]
    assert compaction.compact(lake.bronze, [BASE_DATE, day(1)]) == []
    assert [len(lake.bronze.file_sizes(day(n))) for n in range(3)] == [1, 1, 3]
    assert (
        collect_sorted_rows(lake.bronze.read()),
        lake.bronze.read([day(2)]).inputFiles(),
    ) == (original_rows, uncompacted_files)


def test_compaction_splits_large_batch_into_multiple_files(spark, lake, monkeypatch):
    for start_order in range(0, 1_600, 200):
        rows = [
            (BASE_DATE, tower_id, "N", at(seconds=tower_id), -70, tower_id)
            for tower_id in range(start_order, start_order + 200)
        ]
        lake.bronze.append(
            bronze.to_bronze_schema(make_bronze_df(spark, rows, start_order))
        )
    original_rows = collect_sorted_rows(lake.bronze.read())
    total_bytes = sum(lake.bronze.file_sizes(BASE_DATE))
    monkeypatch.setattr(compaction, "SMALL_BYTES", total_bytes // 5)
    monkeypatch.setattr(compaction, "TARGET_BYTES", total_bytes // 3 + 1)
    assert compaction.compact(lake.bronze) == [BASE_DATE]
    assert 1 < len(lake.bronze.file_sizes(BASE_DATE)) <= 3
    assert collect_sorted_rows(lake.bronze.read()) == original_rows
    assert compaction.compact(lake.bronze) == []
