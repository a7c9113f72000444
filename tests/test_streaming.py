"""Test the streaming jobs against late data, clock skew and crashes. All rows are synthetic."""

from pathlib import Path

import pytest

from tests.builders import (
    BASE_DATE,
    HEADER,
    NOW,
    at,
    day,
    make_bronze_df,
    make_silver_df,
    utc_time,
)
from tests.compare import assert_rows_equal
from towerlake import Lake
from towerlake.functions import utc
from towerlake.functions.naming import daily_file_name_of
from towerlake.operators import joins
from towerlake.sources.csv_records import LINES_SCHEMA
from towerlake.sources.landing import FILES_SCHEMA
from towerlake.sources.scratch import create_small_df
from towerlake.streaming.base import read_parquet_stream
from towerlake.streaming.layers import (
    BronzeIngestJob,
    HourlyTotalsJob,
    SilverCleaningJob,
)
from towerlake.streaming.monitors import (
    QualityMonitorJob,
    TowerStatusJob,
    VolumeAlertsJob,
)
from towerlake.streaming.uptime import TowerUptimeJob

YEAR_2100_EPOCH = 4_102_444_800
SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"


@pytest.fixture
def deliver(spark, lake, tmp_path):
    """Return a function that runs a job on new rows, then replays the micro-batch to simulate a crash before commit."""
    input_dir = str(tmp_path / "inbox")

    def run_and_replay(job, df):
        df.write.parquet(input_dir, mode="append")
        job.start(
            read_parquet_stream(spark, input_dir, job.input_schema)
        ).awaitTermination()
        delete_last_commit(lake, job)
        job.start(
            read_parquet_stream(spark, input_dir, job.input_schema)
        ).awaitTermination()

    return run_and_replay


def delete_last_commit(lake, job):
    commits_dir = Path(lake.root.path, "checkpoints", job.name, "commits")
    last_batch_id = max(
        int(path.name) for path in commits_dir.iterdir() if path.name.isdigit()
    )
    for name in (f"{last_batch_id}", f".{last_batch_id}.crc"):
        (commits_dir / name).unlink(missing_ok=True)


def test_earlier_row_supersedes_stored_row_without_rewrite_until_compaction(
    spark, lake, deliver
):
    job = SilverCleaningJob(lake)
    deliver(
        job,
        make_bronze_df(
            spark,
            [(batch, 1, "N", at(), -70, 1) for batch in (BASE_DATE, day(1))],
            first_order=10,
        ),
    )
    job.fold()
    initial_files = set(lake.silver.read().inputFiles())
    later_df = make_bronze_df(
        spark,
        [(day(1), 1, "N", at(), -70, 2), (day(1), 2, "N", YEAR_2100_EPOCH, -70, 3)],
        first_order=20,
    )
    earlier_df = make_bronze_df(
        spark,
        [(BASE_DATE, 1, "N", at(), -70, -1), (BASE_DATE, "1.0", "N", at(), -70, 4)],
    )
    deliver(job, later_df.unionByName(earlier_df))

    columns = ("processing_date", "tower_id", "data_volume_mb", "source_order")
    expected = [(BASE_DATE, 1, 4.0, 2), (day(1), 1, 1.0, 11), (day(1), 2, 3.0, 21)]
    assert_rows_equal(job.read().select(*columns), expected)
    assert initial_files < set(lake.silver.read().inputFiles())
    reopened_lake = Lake(spark, lake.root.path)
    assert_rows_equal(reopened_lake.silver.read().select(*columns), expected)
    assert reopened_lake.silver.row_counts([BASE_DATE, day(1)]) == {
        BASE_DATE: 1,
        day(1): 2,
    }
    job.fold()
    assert_rows_equal(lake.silver.read().select(*columns), expected)
    assert len(lake.silver.paths()) == 2


def test_late_reading_writes_only_a_delta_and_full_change_log_is_compacted(
    spark, lake, deliver
):
    job = TowerUptimeJob(lake)
    job.fold_every = 2
    deliver(
        job,
        make_silver_df(
            spark, [(BASE_DATE, tower, "N", at(), -70, 1) for tower in range(3)]
        ),
    )
    deliver(job, make_silver_df(spark, [(BASE_DATE, 0, "N", at(hours=1), -70, 1)]))
    compacted_files = job.table.read().inputFiles()
    deliver(job, make_silver_df(spark, [(day(5), 1, "N", at(hours=1), -70, 1)]))
    assert compacted_files and job.table.read().inputFiles() == compacted_files
    assert_rows_equal(
        job.read().select("tower_id", "readings"), [(0, 2), (1, 2), (2, 1)]
    )


def test_bronze_ingests_each_line_exactly_once_across_crashes(spark, lake, deliver):
    file_name = daily_file_name_of(BASE_DATE)
    job = BronzeIngestJob(
        lake, create_small_df(spark, [(file_name, 99, NOW, HEADER)], FILES_SCHEMA)
    )
    deliver(
        job,
        create_small_df(
            spark,
            [(1, file_name, "1,N,1,-70,1"), (2, file_name, " "), (3, "other.csv", "9")],
            LINES_SCHEMA,
        ),
    )
    deliver(
        job,
        create_small_df(
            spark, [(4, file_name, "1,N,1,-70,1"), (5, file_name, "2,N")], LINES_SCHEMA
        ),
    )
    assert_rows_equal(
        job.read().select("source_order", "tower_id", "malformed"),
        [(1, "1", False), (4, "1", False), (5, "2", True)],
    )


def test_restart_with_larger_history_keeps_original_fences(spark, lake, deliver):
    VolumeAlertsJob(lake, make_silver_df(spark, [(BASE_DATE, 1, "N", at(), -70, 1)]))
    restarted_job = VolumeAlertsJob(
        lake,
        make_silver_df(
            spark, [(BASE_DATE, tower, "N", at(), -70, 50) for tower in (1, 2)]
        ),
    )
    deliver(
        restarted_job,
        make_bronze_df(
            spark, [(BASE_DATE, tower, "N", at(), -70, 5) for tower in (1, 2)]
        ),
    )
    assert_rows_equal(
        restarted_job.read().select("tower_id", "upper_fence", "basis"),
        [(1, 1.0, "tower"), (2, 1.0, "network")],
    )


def test_hourly_totals_accept_late_rows_after_a_future_timestamp(spark, lake, deliver):
    job = HourlyTotalsJob(lake)
    deliver(
        job,
        make_silver_df(
            spark,
            [
                (BASE_DATE, 1, "N", at(hours=1), -60, 1),
                (BASE_DATE, 2, "N", YEAR_2100_EPOCH, -70, 5),
            ],
        ),
    )
    deliver(
        job,
        make_silver_df(
            spark,
            [
                (day(5), 3, "N", at(hours=1, seconds=3_599), -80, 2),
                (day(5), 3, "N", at(), -9, 7),
            ],
        ),
    )
    assert_rows_equal(
        job.read(),
        [
            (utc_time(at()), "N", 7.0, -9.0, 1),
            (utc_time(at(hours=1)), "N", 3.0, -70.0, 2),
            (utc_time(YEAR_2100_EPOCH), "N", 5.0, -70.0, 1),
        ],
    )


def test_clock_skewed_days_share_a_partition_but_aggregate_separately(
    spark, lake, deliver
):
    epochs = [at(cycle * utc.DAY_BUCKETS) for cycle in range(-3, 4)]
    hourly_job = HourlyTotalsJob(lake)
    uptime_job = TowerUptimeJob(lake)
    deliver(
        hourly_job,
        make_silver_df(spark, [(BASE_DATE, 1, "N", epoch, -70, 1) for epoch in epochs]),
    )
    deliver(uptime_job, make_silver_df(spark, [(day(1), 1, "N", at(hours=1), -70, 1)]))
    uptime_job.fold()
    assert len(hourly_job.table.partitions()) == len(uptime_job.table.partitions()) == 1
    assert_rows_equal(
        hourly_job.read().select("hour_start"), [(utc_time(epoch),) for epoch in epochs]
    )
    assert_rows_equal(
        uptime_job.read().select("spell_start", "readings"),
        [(utc_time(e), 1 + (e == at())) for e in epochs],
    )


def test_small_aggregation_limits_state_partitions_without_changing_session_config(
    spark, lake, deliver, monkeypatch
):
    job = QualityMonitorJob(lake)
    observed_settings = set()
    original_aggregate = job._aggregate
    monkeypatch.setattr(
        job,
        "_aggregate",
        lambda df: observed_settings.add(spark.conf.get(SHUFFLE_PARTITIONS_KEY))
        or original_aggregate(df),
    )
    deliver(job, make_bronze_df(spark, [(BASE_DATE, 1, "N", at(), -70, 1)]))
    state_store_dirs = Path(lake.root.path, "checkpoints", job.name, "state", "0").glob(
        "[0-9]*"
    )
    assert len(list(state_store_dirs)) == job.state_partitions
    assert (
        observed_settings
        == {spark.conf.get(SHUFFLE_PARTITIONS_KEY)}
        != {str(job.state_partitions)}
    )


def test_null_rate_warning_is_raised_early_and_cleared_when_batch_recovers(
    spark, lake, deliver
):
    job = QualityMonitorJob(lake)
    deliver(job, make_bronze_df(spark, [(BASE_DATE, 1, "N", at(), None, 1)]))
    assert_rows_equal(
        job.read(), [(BASE_DATE, 1, 0, 1, 0, "signal_strength", 100.0, True)]
    )
    deliver(job, make_bronze_df(spark, [(BASE_DATE, 1, "N", at(), -70, 1)] * 19))
    assert_rows_equal(
        job.read(), [(BASE_DATE, 20, 19, 1, 0, "signal_strength", 5.0, False)]
    )


def test_late_rows_and_future_timestamps_do_not_overwrite_tower_status(
    spark, lake, deliver
):
    job = TowerStatusJob(lake)
    deliver(
        job,
        make_bronze_df(
            spark,
            [
                (BASE_DATE, 1, "North", at(hours=5), -70, 1),
                (BASE_DATE, 2, "South", at(), -70, 2),
            ],
        ),
    )
    deliver(
        job,
        make_bronze_df(
            spark,
            [
                (day(1), 1, "East", at(-2), -80, 3),
                (day(1), 1, "East", YEAR_2100_EPOCH, -80, 4),
            ],
            10,
        ),
    )
    assert_rows_equal(
        job.read(),
        [
            (
                1,
                utc_time(at(-2)),
                utc_time(at(hours=5)),
                "NORTH",
                -70.0,
                1.0,
                BASE_DATE,
            ),
            (2, utc_time(at()), utc_time(at()), "SOUTH", -70.0, 2.0, BASE_DATE),
        ],
    )


def test_late_reading_merges_two_uptime_sessions_across_midnight(spark, lake, deliver):
    def make_readings_df(*seconds):
        return make_silver_df(
            spark,
            [(BASE_DATE, 1, "N", at(seconds=second), -70, 1) for second in seconds],
        )

    def make_session_row(start, end, reading_count):
        return 1, utc_time(at(seconds=start)), utc_time(at(seconds=end)), reading_count

    job = TowerUptimeJob(lake)
    deliver(job, make_readings_df(-5_400, 5_400, 10_801))
    assert_rows_equal(
        job.read(),
        [
            make_session_row(-5_400, -5_400, 1),
            make_session_row(5_400, 5_400, 1),
            make_session_row(10_801, 10_801, 1),
        ],
    )
    deliver(job, make_readings_df(0, 0, 5_400))
    assert_rows_equal(
        job.read(),
        [make_session_row(-5_400, 5_400, 3), make_session_row(10_801, 10_801, 1)],
    )


@pytest.mark.parametrize("broadcast_rows", [100, 0], ids=["broadcast", "salted"])
def test_alerts_are_written_exactly_once_using_tower_or_network_fence(
    spark, lake, deliver, monkeypatch, broadcast_rows
):
    monkeypatch.setattr(joins, "BROADCAST_ROWS", broadcast_rows)
    history_df = make_silver_df(
        spark,
        [
            (BASE_DATE, tower, "N", at(), -70, volume)
            for tower, volume in ((1, 1), (1, 1), (2, 2), (2, 2))
        ],
    )
    job = VolumeAlertsJob(lake, history_df)
    rows = [
        (BASE_DATE, tower, "N", at(), -70, volume)
        for tower, volume in ((1, 1), (1, 1.5), (1, 1.5), (2, 1.5), (3, 5), (3, 6))
    ]
    deliver(job, make_bronze_df(spark, rows))
    alerts_df = job.read().select("source_order", "upper_fence", "basis")
    assert_rows_equal(
        alerts_df, [(2, 1.0, "tower"), (3, 1.0, "tower"), (6, 5.0, "network")]
    )
