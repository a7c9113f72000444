"""Tests that task sizes stay bounded as the input grows, without changing results. All readings are synthetic."""

import re

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count_distinct, lit, spark_partition_id

from tests.builders import (
    at,
    day,
    make_history,
    make_bronze_df,
    make_silver_df,
    write_daily_file,
)
from tests.compare import (
    assert_matches_sql,
    assert_rows_equal,
    connect_duckdb,
    collect_sorted_rows,
)
from tests.spying import parquet_writes
from towerlake import Lake, Landing, tasks
from towerlake.analytics import availability, placement, regions, towers
from towerlake.models import anomaly_scores, load_clusters, missing_traffic
from towerlake.operators import joins
from towerlake.operators.verdicts import RowValidation
from towerlake.plans import quality_records, stages
from towerlake.queries.catalog import discover_queries
from towerlake.queries.dataset import Dataset
from towerlake.queries.sql import load_sql
from towerlake.session import hand_over, create_isolated_session
from towerlake.sources.scratch import create_small_df
from towerlake.streaming.layers import SilverCleaningJob
from towerlake.streaming.monitors import TowerStatusJob, VolumeAlertsJob
from towerlake.streaming.replay import replay_in_micro_batches

READINGS = [
    (
        tower,
        "NORTH",
        at(days, hours),
        -120 + tower * (hours // 6),
        1 + tower * (hours // 6),
    )
    for tower in range(1, 11)
    for days in range(5)
    for hours in range(24)
    if (tower + days * 5 + hours) % 17
]
RAW_ROWS = [
    (day(batch), tower % 150, "N", at(batch), -70, tower)
    for batch in range(3)
    for tower in range(200)
]


@pytest.fixture
def plain(spark):
    """A session with Spark's default partitioned write behavior, which sorts each task's rows."""
    return create_isolated_session(
        spark, {"spark.sql.maxConcurrentOutputFileWriters": "0"}
    )


def get_partition_sizes(df):
    return [size for _, size in df.groupBy(spark_partition_id()).count().collect()]


def get_shuffle_partition_counts(plan, keys):
    return {
        int(count)
        for count in re.findall(
            rf"hashpartitioning\({keys}, (\d+)\)", re.sub(r"#\d+L?", "", plan)
        )
    }


def get_executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_large_lookup_replicates_only_skewed_keys(spark, monkeypatch):
    monkeypatch.setattr(joins, "BROADCAST_ROWS", 0)
    monkeypatch.setattr(joins, "CROWDED_ROWS", 50)
    keys = [0] * 500 + [*range(1, 120), None]
    df = create_small_df(spark, enumerate(keys), "id int, key int")
    lookup = joins.SkewSafeLookup(
        create_small_df(
            spark, [(key, -key) for key in range(100)], "key int, label int"
        ),
        ["key"],
    )
    right_dfs = []
    real_join = type(df).join
    monkeypatch.setattr(
        type(df),
        "join",
        lambda left, right, *args: right_dfs.append(right)
        or real_join(left, right, *args),
    )
    joined_df = lookup.join(df, spread_by="id", how="left")
    assert right_dfs[-1].count() == 99 + joins.SALT_BUCKETS
    assert_rows_equal(
        joined_df,
        [
            (key, row_id, -key if key in range(100) else None)
            for row_id, key in enumerate(keys)
        ],
    )


def test_scores_are_unchanged_when_models_exceed_broadcast_threshold(
    spark, monkeypatch
):
    silver_df = make_silver_df(
        spark, [(day(5), *row) for row in READINGS[::7]]
    ).withColumn("source_order", lit(0))
    expected = collect_sorted_rows(
        anomaly_scores.score_readings(make_history(spark, READINGS), silver_df)
    )
    monkeypatch.setattr(joins, "BROADCAST_ROWS", 0)
    with parquet_writes() as writes:
        assert_rows_equal(
            anomaly_scores.score_readings(make_history(spark, READINGS), silver_df),
            expected,
        )
    assert not [write for write in writes if "signal_quartiles" in write.columns]


def test_multiline_records_are_reassembled_with_one_task_per_file_split(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(tasks, "SPLIT_BYTES", 500)
    records = [f'{tower},"NORTH\nEAST",{at()},-70,1' for tower in range(300)]
    write_daily_file(tmp_path / "source", day(0), *records)
    lines_df = Landing.from_folder(spark, str(tmp_path / "source")).lines
    assert_rows_equal(
        lines_df.select("source_order", "line"), list(enumerate(records, 1))
    )
    assert max(get_partition_sizes(lines_df)) < 40


def test_large_table_is_read_in_small_partitions_in_callers_session(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(tasks, "SPLIT_BYTES", 10_000)
    spark.range(20_000, numPartitions=40).write.parquet(
        str(tmp_path / "raw_readings.parquet")
    )
    df = Dataset(spark, str(tmp_path)).raw_readings()
    assert df.sparkSession is spark
    assert get_partition_sizes(df) == [500] * 40


def test_validation_with_many_duplicates_uses_small_single_batch_partitions(
    spark, monkeypatch
):
    raw_df = make_bronze_df(spark, RAW_ROWS)
    expected = collect_sorted_rows(
        RowValidation(raw_df)
        .rows()
        .select("source_order", "reason", "kept_source_order")
    )
    monkeypatch.setattr(joins, "BROADCAST_ROWS", 0)
    monkeypatch.setattr(tasks, "TASK_ROWS", 50)
    with parquet_writes() as writes:
        validated_df = RowValidation(raw_df).rows()
    assert get_shuffle_partition_counts(
        writes[0].plan, "processing_date, tower_id, timestamp"
    ) == {12}
    assert_rows_equal(
        validated_df.select("source_order", "reason", "kept_source_order"), expected
    )
    stats = (
        validated_df.groupBy(spark_partition_id())
        .agg(F.count("*"), count_distinct("processing_date"))
        .collect()
    )
    assert len(stats) == 12 and all(
        size < 100 and batch_count == 1 for _, size, batch_count in stats
    )


@pytest.mark.parametrize(
    "broadcast_rows", [1_000_000, 0], ids=["few repeats", "many repeats"]
)
def test_layers_are_written_without_sorting_by_batch(
    plain, tmp_path, monkeypatch, broadcast_rows
):
    monkeypatch.setattr(joins, "BROADCAST_ROWS", broadcast_rows)
    monkeypatch.setattr(tasks, "TASK_ROWS", 50)
    monkeypatch.setattr(tasks, "SPLIT_BYTES", 1_000)
    lake = Lake(plain, str(tmp_path))
    raw_df = make_bronze_df(plain, RAW_ROWS)
    writer_limits = []
    real_parquet = type(raw_df.write).parquet

    def spy_parquet(writer, path, **options):
        if "source_order" in writer._df.columns:
            writer_limits.append(
                writer._df.sparkSession.conf.get(
                    "spark.sql.maxConcurrentOutputFileWriters"
                )
            )
        real_parquet(writer, path, **options)

    monkeypatch.setattr(type(raw_df.write), "parquet", spy_parquet)
    stages.ingest_rows(lake, raw_df)
    assert stages.build_silver(lake, lake.bronze.partitions()).row_counts == {
        day(batch): 150 for batch in range(3)
    }
    assert_rows_equal(
        lake.quality_reports.read().select("initial_count", "duplicate_count"),
        [(200, 50)] * 3,
    )
    assert quality_records.write_quarantine(lake, raw_df).count() == 150
    assert len(writer_limits) == 3 and "0" not in writer_limits


@pytest.mark.parametrize(
    ("analysis", "keys"),
    [
        (towers.daily_summary, "tower_id, date"),
        (availability.fill_gaps, "tower_id"),
        (towers.weak_signal_episodes, "tower_id"),
        (towers.stuck_value_runs, "tower_id, date"),
        (towers.stuck_value_runs, "tower_id"),
        (towers.stuck_value_runs, "tower_id, run"),
        (placement.region_history, "tower_id, run"),
        (regions.hourly_grid, "tower_id, date"),
        (missing_traffic.missing_traffic, "tower_id"),
        (load_clusters.load_profiles, "tower_id"),
    ],
)
def test_analysis_shuffle_partitions_scale_with_reading_count(
    spark, monkeypatch, analysis, keys
):
    expected = collect_sorted_rows(analysis(make_history(spark, READINGS)))
    num_partitions = spark.sparkContext.defaultParallelism + 5
    monkeypatch.setattr(tasks, "TASK_ROWS", len(READINGS) / (num_partitions - 0.5))
    with parquet_writes() as writes:
        result = analysis(make_history(spark, READINGS))
    assert num_partitions in get_shuffle_partition_counts(
        get_executed_plan(result) + "".join(write.plan for write in writes), keys
    )
    assert expected
    assert_rows_equal(result, expected)


def test_streaming_silver_is_written_and_deduplicated_in_small_partitions(
    spark, lake, monkeypatch
):
    monkeypatch.setattr(tasks, "TASK_ROWS", 15)
    with parquet_writes() as writes:
        silver_df = replay_in_micro_batches(
            lambda: SilverCleaningJob(lake), make_bronze_df(spark, RAW_ROWS)
        )
    assert all(
        min(
            get_shuffle_partition_counts(
                write.plan, "processing_date, tower_id, timestamp"
            )
        )
        > 8
        for write in writes[1:]
    )
    assert max(get_partition_sizes(silver_df)) <= 30
    first_rows = [
        (batch, tower) for batch, tower, *_, volume in RAW_ROWS if volume < 150
    ]
    assert_rows_equal(
        silver_df.select("processing_date", "data_volume_mb"),
        [(batch, float(tower)) for batch, tower in first_rows],
    )


def test_replay_splits_rows_into_micro_batches_without_sorting(
    spark, plain, lake, monkeypatch
):
    raw_df = hand_over(make_bronze_df(spark, RAW_ROWS), plain)
    writer_limits = []
    real_parquet = type(raw_df.write).parquet

    def spy_parquet(writer, path, **options):
        writer_limits.append(
            writer._df.sparkSession.conf.get("spark.sql.maxConcurrentOutputFileWriters")
        )
        real_parquet(writer, path, **options)

    monkeypatch.setattr(type(raw_df.write), "parquet", spy_parquet)
    assert replay_in_micro_batches(lambda: TowerStatusJob(lake), raw_df).count() == 150
    assert writer_limits[0] != "0"


def test_outlier_fence_shuffle_partitions_scale_with_history_size(
    spark, lake, monkeypatch
):
    monkeypatch.setattr(tasks, "TASK_ROWS", 50)
    with parquet_writes() as writes:
        alerts_job = VolumeAlertsJob(
            lake,
            make_silver_df(spark, [(day(0), *reading) for reading in READINGS[:1_000]]),
        )
    assert get_shuffle_partition_counts(writes[0].plan, r"tower_id, \w+") == {20}
    assert alerts_job.tower_fences.table.count() == len(
        {tower for tower, *_ in READINGS[:1_000]}
    )


@pytest.mark.parametrize(
    "name",
    [
        "stage_silver",
        "atomic_day_replace",
        "quarantine",
    ],
)
def test_load_with_many_duplicates_in_small_partitions_matches_reference_sql(
    spark, data_dir, monkeypatch, name
):
    monkeypatch.setattr(joins, "BROADCAST_ROWS", 0)
    monkeypatch.setattr(tasks, "TASK_ROWS", 200)
    query = discover_queries()[name]
    with parquet_writes() as writes:
        result = query(spark, data_dir)
    assert any(
        re.search(r"\bbucket#.*REPARTITION_BY_NUM", write.plan) for write in writes
    )
    assert_matches_sql(result, connect_duckdb(data_dir), load_sql(query))
