"""Tests for validation, deduplication and rejection reasons from bronze to gold. The invalid rows are synthetic."""

import random

import pytest
from pyspark.sql.functions import col

from tests.builders import BASE_DATE, at, day, make_bronze_df
from tests.compare import assert_rows_equal, collect_sorted_rows
from towerlake import Settings
from towerlake.operators import cleaning, gold, joins, verdicts
from towerlake.operators.verdicts import RowValidation
from towerlake.quality import batches, outliers

EDGE_CASE_ROWS = [
    (1, "North", at(), -70, 10),
    (1, "North", at(), -60, 99),
    (2, " south ", at(), 51, 20),
    (2, " south ", at(), 50, "30  "),
    (3, "EAST", at(seconds=3_599), -150, 0),
    (4, "East", at(hours=1), -150.1, 5),
    ("T5", "West", at(hours=1), -80, 15),
    (6, "West", "bad", -80, 25),
    (7, "West", at(hours=1), None, 35),
    (8, "West", at(hours=1), -80, "NaN"),
    (9, "West", at(hours=1), -80, -1),
    (10, None, at(hours=1), -90, 40),
    (11, "Central", at(hours=1), -90, 45),
    ("12.0", "north", at(seconds=60), -80, 5110),
    (13, "North", at() * 1_000, -80, 50),
    (14, "North", at(seconds=-1), -100, 64),
]


@pytest.fixture
def edge(spark):
    return make_bronze_df(spark, [(BASE_DATE, *row) for row in EDGE_CASE_ROWS])


def test_rows_are_filtered_before_deduplication(edge):
    assert_rows_equal(
        cleaning.silver_rows(edge).select("source_order"),
        [(source_order,) for source_order in (1, 4, 5, 12, 13, 14, 15, 16)],
    )


def test_rejected_rows_have_first_reason_and_raw_values(edge):
    assert_rows_equal(
        verdicts.select_rejected_rows(RowValidation(edge).rows()).select(
            "source_order", "reason", "kept_source_order", "tower_id"
        ),
        [
            (2, "duplicate", 1, "1"),
            (3, "signal_out_of_range", None, "2"),
            (6, "signal_out_of_range", None, "4"),
            (7, "null_value", None, "T5"),
            (8, "null_value", None, "6"),
            (9, "null_value", None, "7"),
            (10, "null_value", None, "8"),
            (11, "negative_volume", None, "9"),
        ],
    )


def test_gold_keeps_late_rows_in_their_batch_and_excludes_null_event_times(edge):
    hourly_df = gold.aggregate_hourly(cleaning.silver_rows(edge))
    assert_rows_equal(
        hourly_df.select(*gold.HOURLY_COLUMNS),
        [
            (BASE_DATE, day(-1), 23, "NORTH", 64.0, -100.0, 1),
            (BASE_DATE, BASE_DATE, 0, "EAST", 0.0, -150.0, 1),
            (BASE_DATE, BASE_DATE, 0, "NORTH", 5120.0, -75.0, 2),
            (BASE_DATE, BASE_DATE, 0, "SOUTH", 30.0, 50.0, 1),
            (BASE_DATE, BASE_DATE, 1, "CENTRAL", 45.0, -90.0, 1),
            (BASE_DATE, BASE_DATE, 1, "NONE", 40.0, -90.0, 1),
        ],
    )


def test_daily_mean_is_weighted_by_reading_count(spark):
    rows = [
        (BASE_DATE, tower_id, "North", at(hours=hour), signal, 512)
        for tower_id, hour, signal in ((1, 0, -60), (2, 0, -60), (3, 1, -90))
    ]
    daily_df = gold.aggregate_daily(
        gold.aggregate_hourly(cleaning.silver_rows(make_bronze_df(spark, rows)))
    )
    assert_rows_equal(
        daily_df.select(*gold.DAILY_COLUMNS),
        [(BASE_DATE, BASE_DATE, "NORTH", 1536.0, -70.0, 3, -90.0, -60.0, 1.5)],
    )


def test_quality_checks_run_on_unfiltered_rows(edge):
    assert_rows_equal(batches.row_counts(edge), [(BASE_DATE, 16, 8, 8, 3)])
    assert_rows_equal(
        outliers.compute_batch_fences(edge), [(BASE_DATE, 15, 12.5, 47.5, 152.5)]
    )
    anomalies_df = outliers.find_volume_anomalies(edge).select("source_order", "kind")
    assert_rows_equal(anomalies_df, [(10, "null"), (11, "negative"), (14, "high")])


def test_signal_bounds_affect_which_duplicate_is_kept(edge):
    silver_df = cleaning.silver_rows(edge, Settings(max_signal=100)).filter(
        col("tower_id") == 2
    )
    assert_rows_equal(silver_df.select("source_order"), [(3,)])


def test_deduplicates_per_batch_on_parsed_tower_id(spark):
    rows = [
        (batch_date, tower_id, "North", at(), -70, 1)
        for batch_date in (BASE_DATE, day(1))
        for tower_id in ("101", "101.0", "1.01e2")
    ]
    silver_df = cleaning.silver_rows(make_bronze_df(spark, rows))
    assert_rows_equal(
        silver_df.select("processing_date", "tower_id", "source_order"),
        [(BASE_DATE, 101, 1), (day(1), 101, 4)],
    )


@pytest.mark.parametrize("broadcast_rows", [1_000, 0], ids=["broadcast", "shuffle"])
def test_row_validation_matches_sequential_reference_with_skewed_key(
    spark, monkeypatch, broadcast_rows
):
    monkeypatch.setattr(joins, "BROADCAST_ROWS", broadcast_rows)
    monkeypatch.setattr(verdicts, "FLOODS", 2)
    rng = random.Random(3)
    keys = [
        (
            (BASE_DATE, 1, 0)
            if rng.random() < 1 / 3
            else (day(rng.randrange(2)), rng.randrange(40), rng.randrange(9))
        )
        for _ in range(900)
    ]
    volumes = [rng.choice([1, 2, 3, -1]) for _ in keys]
    bronze_df = make_bronze_df(
        spark,
        [
            (batch_date, tower_id, "N", at(hours=hour), -70, volume)
            for (batch_date, tower_id, hour), volume in zip(keys, volumes, strict=True)
        ],
    ).repartition(5)

    first_order_by_key, expected = {}, []
    for source_order, (key, volume) in enumerate(zip(keys, volumes, strict=True), 1):
        if volume < 0:
            expected.append((source_order, "negative_volume", None))
        elif first_order_by_key.setdefault(key, source_order) == source_order:
            expected.append((source_order, None, None))
        else:
            expected.append((source_order, "duplicate", first_order_by_key[key]))

    validation = RowValidation(bronze_df)
    assert validation.needs_shuffle == (broadcast_rows == 0)
    assert_rows_equal(
        validation.rows().select("source_order", "reason", "kept_source_order"),
        expected,
    )
    assert collect_sorted_rows(
        verdicts.kept_rows(validation.rows())
    ) == collect_sorted_rows(cleaning.silver_rows(bronze_df))


def test_settings_reject_min_signal_above_max_signal():
    with pytest.raises(ValueError, match="min_signal"):
        Settings(min_signal=10, max_signal=0)


@pytest.mark.parametrize(
    "dictionary_bytes", [cleaning.DICTIONARY_BYTES, 0], ids=["coded", "as text"]
)
def test_deduplication_keeps_region_of_first_row(spark, monkeypatch, dictionary_bytes):
    monkeypatch.setattr(cleaning, "DICTIONARY_BYTES", dictionary_bytes)
    regions = {
        " north": "NORTH",
        None: "NONE",
        "": "NONE",
        "NA": "NONE",
        "\u2003": "",
        "süd" * 50_000: "SÜD" * 50_000,
    }
    rows = [
        (BASE_DATE, tower_id, region, at(), -70, 1)
        for tower_id, raw_region in enumerate(regions)
        for region in (raw_region, "later")
    ]
    silver_df = cleaning.silver_rows(make_bronze_df(spark, rows).repartition(3))
    assert_rows_equal(
        silver_df.select("tower_id", "region"), list(enumerate(regions.values()))
    )
