"""Test boundary cases of the quality checks and accuracy of the approximate checks. Invalid rows are synthetic."""

import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col, rand

from tests.builders import (
    BASE_DATE,
    NOW,
    at,
    day,
    make_bronze_df,
    make_silver_df,
    write_daily_file,
)
from tests.compare import assert_rows_equal, collect_sorted_rows
from towerlake import Landing
from towerlake.analytics import sketches
from towerlake.operators import cleaning, ranks
from towerlake.plans import gate, quality_records
from towerlake.quality import batches, columns, drift, outliers, senders
from towerlake.sources.scratch import create_small_df


def make_volume_df(spark, volumes_by_batch):
    rows = [
        (batch, 1, "N", index, -70, volume)
        for batch, values in volumes_by_batch.items()
        for index, volume in enumerate(values)
    ]
    return make_bronze_df(spark, rows)


def assert_within_rank_error(estimate, values, probability, rank_error):
    tolerance = rank_error + 1 / len(values)
    low, high = np.quantile(
        values, np.clip([probability - tolerance, probability + tolerance], 0, 1)
    )
    assert low <= estimate <= high


def test_null_rate_of_exactly_five_percent_does_not_warn(spark):
    raw_df = make_volume_df(
        spark, {BASE_DATE: [None] + [1] * 19, day(1): ["junk"] + [1] * 18}
    )
    null_rates_df = columns.check_null_rates(raw_df).filter(
        col("column_name") == "data_volume_mb"
    )
    assert_rows_equal(
        null_rates_df.select("processing_date", "nulls", "warn"),
        [(BASE_DATE, 1, False), (day(1), 1, True)],
    )


def test_quality_scores_round_half_up(spark):
    counts = [
        (day(0), 13, 10),
        (day(1), 16, 1),
        (day(2), 2_000, 1_999),
        (day(3), 5, 0),
        (day(4), 0, 0),
    ]
    counts_df = create_small_df(
        spark, counts, "processing_date date, initial_count bigint, final_count bigint"
    )
    assert [
        row[-1]
        for row in collect_sorted_rows(batches.compute_quality_scores(counts_df))
    ] == [76.9, 6.3, 100.0, 0.0, None]


def test_future_timestamps_do_not_make_a_batch_fresh(spark):
    epochs_by_batch = {
        BASE_DATE: [at(-1)],
        day(1): [at(-1, 23), at(2)],
        day(2): [at(9), "junk"],
    }
    raw_df = make_bronze_df(
        spark,
        [
            (batch, 1, "N", epoch, -70, 1)
            for batch, epochs in epochs_by_batch.items()
            for epoch in epochs
        ],
    )
    assert_rows_equal(
        batches.check_freshness(raw_df).drop("latest_event_time"),
        [(BASE_DATE, 1, 0, False), (day(1), 2, 1, True), (day(2), None, 1, True)],
    )


def test_infinite_retained_volume_does_not_affect_duplicate_total(spark):
    raw_df = make_bronze_df(
        spark, [(BASE_DATE, 1, "N", at(), -70, volume) for volume in ("inf", 2, 3)]
    )
    assert_rows_equal(
        batches.reconcile_batches(raw_df).select("duplicate_mb", "gold_mb"),
        [(5.0, float("inf"))],
    )


def test_outlier_trimming_iterates_until_no_value_exceeds_the_fence(spark):
    volumes = [1.5**power for power in range(60)]
    remaining, passes = volumes, 0
    while True:
        q1, q3 = np.quantile(remaining, [0.25, 0.75])
        fence = q3 + 3 * (q3 - q1)
        if max(remaining) <= fence:
            break
        remaining, passes = [
            volume for volume in remaining if volume <= fence
        ], passes + 1
    assert passes > 3

    trimmed_df = outliers.trim_to_fence(
        cleaning.silver_rows(make_volume_df(spark, {BASE_DATE: volumes, day(1): [5]}))
    )
    removed = volumes[len(remaining) :]
    assert_rows_equal(
        trimmed_df,
        [
            (
                BASE_DATE,
                passes,
                fence,
                len(remaining),
                sum(remaining),
                len(removed),
                sum(removed),
            ),
            (day(1), 0, 5.0, 1, 5.0, 0, 0.0),
        ],
    )


def test_drift_matches_ks_statistic_with_range_partitioned_ranks(spark, monkeypatch):
    monkeypatch.setattr(ranks, "TASK_VALUES", 50)
    rng = np.random.default_rng(7)
    baseline = rng.normal(-80, 5, 400).round(1)
    new_batches = {
        BASE_DATE: rng.normal(-80, 5, 200).round(1),
        day(1): rng.normal(-88, 5, 200),
        day(2): np.array([0.0]),
    }

    def make_signal_df(signals_by_batch):
        return make_silver_df(
            spark,
            [
                (batch, 1, "N", 0, signal, 1)
                for batch, values in signals_by_batch.items()
                for signal in values
            ],
        )

    def ks_statistic(values):
        return max(
            abs((values <= x).mean() - (baseline <= x).mean())
            for x in [*values, *baseline]
        )

    expected = [
        (batch, len(values), values.mean(), ks_statistic(values))
        for batch, values in new_batches.items()
    ]
    assert_rows_equal(
        drift.compute_signal_drift(
            make_signal_df(new_batches), make_signal_df({BASE_DATE: baseline})
        ),
        expected,
    )


def test_rerun_overwrites_batch_in_metrics_history_and_quarantine(spark, lake):
    for raw_df in (
        make_volume_df(spark, {BASE_DATE: [1, 1, -1], day(3): [1, -1]}),
        make_volume_df(spark, {day(3): [1] * 7}),
    ):
        metrics_df = quality_records.write_quality_metrics(lake, raw_df)
        quarantine_df = quality_records.write_quarantine(lake, raw_df)
    trend_df = batches.compute_metric_trend(metrics_df).filter(
        col("metric") == "final_count"
    )
    assert_rows_equal(
        trend_df,
        [
            (BASE_DATE, "final_count", 2, None, None),
            (day(3), "final_count", 7, BASE_DATE, 5),
        ],
    )
    assert_rows_equal(
        quarantine_df.select("processing_date", "reason", "data_volume_mb"),
        [(BASE_DATE, "negative_volume", "-1")],
    )


def test_quality_gate_stores_every_applicable_check(spark, lake, tmp_path):
    write_daily_file(tmp_path / "in", BASE_DATE, f"1,,{at(-1)},-70,1")
    write_daily_file(tmp_path / "in", day(1), f"T1,North,{at(1)},-70,1")
    write_daily_file(tmp_path / "in", day(2))
    result = gate.run_quality_gate(
        lake,
        Landing.from_folder(spark, str(tmp_path / "in")),
        map(day, range(4)),
        now=NOW,
    )
    assert_rows_equal(
        result.verdicts,
        [
            (BASE_DATE, "pass", []),
            (day(1), "warn", ["bad_type", "null_rate"]),
            (day(2), "warn", ["stale"]),
            (day(3), "fail", ["missing"]),
        ],
    )
    assert result.failed == {day(3): "missing"}
    check_counts_df = (
        lake.gate_checks.read().groupBy("processing_date", "checked_at").count()
    )
    assert_rows_equal(
        check_counts_df,
        [
            (day(offset), NOW.replace(tzinfo=None), 6 if offset < 3 else 1)
            for offset in range(4)
        ],
    )


def test_review_sample_is_unbiased_and_independent_of_row_order(spark):
    batch_sizes = {day(offset): 300 for offset in range(30)} | {day(30): 20, day(31): 3}
    rows = [
        (batch, order, "duplicate")
        for batch, size in batch_sizes.items()
        for order in range(size)
    ]
    rejected_df = create_small_df(
        spark, rows, "processing_date date, source_order bigint, reason string"
    )
    sample = collect_sorted_rows(senders.sample_for_review(rejected_df))

    assert sample == collect_sorted_rows(
        senders.sample_for_review(rejected_df.orderBy(rand(1)).repartition(3))
    )
    assert len(set(sample)) == len(sample)
    assert Counter(row[1] for row in sample) == {
        batch: min(20, size) for batch, size in batch_sizes.items()
    }
    assert {(size, weight) for *_, size, weight in sample} == {
        (300, 15.0),
        (20, 1.0),
        (3, 1.0),
    }
    assert np.mean(
        [(order + 0.5) / size for order, *_, size, _ in sample if size > 20]
    ) == pytest.approx(0.5, abs=0.05)


def test_approximate_quartiles_are_within_rank_error(spark):
    rng = np.random.default_rng(8)
    volumes_by_batch = {
        day(size % 100): sorted(rng.lognormal(size=size) - 0.1)
        for size in (1, 2, 3, 4, 5, 20_006)
    }
    estimates = outliers.estimate_batch_fences(
        make_volume_df(spark, volumes_by_batch | {day(9): [None, "junk"]})
    ).collect()
    for batch, count, q1, q3, fence in estimates:
        values = volumes_by_batch.get(batch, [])
        assert count == len(values)
        if values:
            assert_within_rank_error(q1, values, 0.25, 0.005)
            assert_within_rank_error(q3, values, 0.75, 0.005)
        assert fence == (q3 + 3 * (q3 - q1) if values else None)
    assert len(estimates) == 7


def test_approximate_percentiles_are_within_rank_error(spark):
    rng = np.random.default_rng(9)
    signals = {
        f"R{size}": rng.uniform(-150, 50, size)
        for size in (1, 2, 10, 20, 21, 60, 15_000)
    }
    rows = [
        (BASE_DATE, 1, region, at(), signal, signal + 150)
        for region, values in signals.items()
        for signal in values
    ]
    rows.append((BASE_DATE, 1, "UNDATED", at() * 1_000, -70, 1))
    estimates = sketches.signal_percentiles(make_silver_df(spark, rows)).collect()
    assert {row.region: row.readings for row in estimates} == {
        region: len(values) for region, values in signals.items()
    }
    for row in estimates:
        for probability, estimate in (
            (0.05, row.signal_p05),
            (0.5, row.signal_p50),
            (0.95, row.signal_p95),
        ):
            assert_within_rank_error(estimate, signals[row.region], probability, 0.01)
        assert_within_rank_error(row.volume_p95, signals[row.region] + 150, 0.95, 0.01)


def test_stored_sketches_estimate_distinct_towers_over_any_date_range(spark, lake):
    towers_by_day = {
        0: range(6_000),
        1: range(3_000, 9_000),
        6: range(5),
        7: range(20_000, 20_003),
        30: range(1),
    }
    rows = [
        (day(offset + tower % 2), tower, "NORTH", at(offset), -70, 1)
        for offset, towers in towers_by_day.items()
        for tower in towers
    ]
    lake.tower_sketches.replace(
        sketches.tower_sketches(make_silver_df(spark, rows)), map(day, range(32))
    )
    sketches_df = lake.tower_sketches.read()

    estimates = sorted(sketches.active_towers(sketches_df).collect())
    assert {row.date: row.readings for row in estimates} == {
        day(offset): len(towers) for offset, towers in towers_by_day.items()
    }
    assert [row.towers_day for row in estimates] == pytest.approx(
        [6_000, 6_000, 5, 3, 1], rel=0.03
    )
    assert [row.towers_7d for row in estimates] == pytest.approx(
        [6_000, 9_000, 9_000, 6_008, 1], rel=0.03
    )
    assert sketches.active_towers_between(
        sketches_df, day(1), day(6)
    ).first().towers == pytest.approx(6_005, rel=0.03)


def test_heavy_hitters_are_found_when_tower_count_exceeds_sketch_capacity(spark):
    towers = (
        ["1", "1.0"] * 500
        + ["2"] * 6_000
        + ["3"] * 790
        + list(range(100, 12_310))
        + [None, "junk"] * 2_000
    )
    random.Random(10).shuffle(towers)
    rows = [(BASE_DATE, tower, "N", 0, -70, 1) for tower in towers] + [
        (day(1), tower, "N", 0, -70, 1) for tower in range(20)
    ]
    rows += [(day(2), tower, "N", 0, -70, 1) for tower in range(26)]
    heavy_hitters = {
        (row[0], row.tower_id): row
        for row in senders.find_heavy_hitter_towers(
            make_bronze_df(spark, rows).repartition(4)
        ).collect()
    }

    assert set(heavy_hitters) == {
        (BASE_DATE, 1),
        (BASE_DATE, 2),
        *((day(1), tower) for tower in range(20)),
    }
    assert heavy_hitters[BASE_DATE, 1].batch_rows == 20_000
    assert [
        heavy_hitters[BASE_DATE, tower].estimated_rows for tower in (1, 2)
    ] == pytest.approx([1_000, 6_000], abs=200)
