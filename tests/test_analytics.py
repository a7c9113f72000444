"""Edge-case tests for analytics and batch quality checks, using synthetic rows and hand-computed results."""

from tests.builders import (
    BASE_DATE,
    HEADER,
    NOW,
    at,
    day,
    make_history,
    make_bronze_df,
    make_silver_df,
    utc_time,
)
from tests.compare import assert_rows_equal, collect_sorted_rows
from towerlake import Settings
from towerlake.analytics import availability, deliveries, placement, regions, towers
from towerlake.functions.naming import daily_file_name_of
from towerlake.operators import gold
from towerlake.operators.history import History
from towerlake.plans import restatement
from towerlake.quality import batches, columns, files, senders
from towerlake.quality.tables import TableCheck
from towerlake.sources.landing import FILES_SCHEMA
from towerlake.sources.scratch import create_small_df


def hour(offset: int):
    return utc_time(at(hours=offset))


def make_hourly_readings(
    tower_id: int, hours, region: str = "NORTH", signal: float = -70, volume: float = 1
) -> list[tuple]:
    return [(tower_id, region, at(hours=offset), signal, volume) for offset in hours]


def test_regional_outage_at_period_end_is_ongoing_incident(spark):
    readings = [
        row
        for tower_id in range(10)
        for row in make_hourly_readings(tower_id, range(30))
    ] + make_hourly_readings(99, range(48), "SOUTH")
    assert_rows_equal(
        availability.regional_incidents(make_history(spark, readings)),
        [("NORTH", hour(30), hour(48), 10, 1.0, 180, True)],
    )


def test_regional_incidents_use_last_known_region(spark):
    readings = [
        row
        for tower_id in range(10)
        for row in make_hourly_readings(tower_id, [0, *range(8, 24)])
        + make_hourly_readings(tower_id, [1], "NONE")
    ]
    assert_rows_equal(
        availability.regional_incidents(make_history(spark, readings)),
        [("NORTH", hour(2), hour(8), 10, 1.0, 60, False)],
    )


def test_outage_requires_two_missing_hours_and_can_extend_to_period_end(spark):
    history = make_history(
        spark,
        make_hourly_readings(1, [0, 2, 5, 6, *range(7, 22)])
        + make_hourly_readings(2, [22]),
    )
    assert_rows_equal(
        availability.outage_gaps(history),
        [
            (1, hour(3), hour(5), 2, False, "NORTH"),
            (1, hour(22), hour(24), 2, True, "NORTH"),
        ],
    )


def test_fill_gaps_interpolates_up_to_three_missing_hours(spark):
    history = make_history(
        spark,
        make_hourly_readings(1, [0], volume=0)
        + make_hourly_readings(1, [4, 9], volume=8),
    )
    assert_rows_equal(
        availability.fill_gaps(history).select(
            "hour_start", "data_volume_mb", "filled"
        ),
        [*((hour(n), 2.0 * n, 0 < n < 4) for n in range(5)), (hour(9), 8.0, False)],
    )


def test_completeness_includes_empty_days_only_between_tower_readings(spark):
    history = make_history(
        spark,
        make_hourly_readings(1, [*range(1, 24), 48]) + make_hourly_readings(2, [30]),
    )
    assert_rows_equal(
        availability.hourly_completeness(history)
        .filter("tower_id = 1")
        .drop("tower_id", "readings"),
        [(BASE_DATE, 23, [0]), (day(1), 0, [*range(24)]), (day(2), 1, [*range(1, 24)])],
    )


def test_signal_trend_fits_steep_lines_exactly_and_is_null_for_two_readings(spark):
    readings = [
        (
            tower_id,
            "N",
            at(seconds=second),
            49.3 - (6.9 - tower_id / 100) * second / 86_400,
            1,
        )
        for tower_id in range(40)
        for second in range(tower_id, 28 * 86_400, 40_009)
    ]
    trends_by_tower = {
        row.tower_id: row
        for row in towers.signal_trend(
            make_history(spark, readings + make_hourly_readings(99, [0, 1]))
        ).collect()
    }
    assert tuple(trends_by_tower.pop(99)) == (99, 2, None, None, None)
    assert max(row.rmse for row in trends_by_tower.values()) < 1e-9
    assert (
        abs(trends_by_tower[0].slope_db_per_day + 6.9)
        + abs(trends_by_tower[0].start_signal - 49.3)
        < 1e-9
    )


def test_clock_faults_distinguish_persistent_from_sporadic_errors(spark):
    def make_reading(tower_id, day_offset, hour_offset):
        has_clock_reset = (
            (day_offset == 3 and hour_offset >= 12)
            if tower_id == 0
            else hour_offset == tower_id
        )
        return (
            day(day_offset),
            tower_id,
            "N",
            (hour_offset if has_clock_reset else at(day_offset, hour_offset)),
            -70,
            1,
        )

    silver_df = make_silver_df(
        spark,
        [
            make_reading(tower_id, day_offset, n)
            for tower_id in range(5)
            for day_offset in range(20)
            for n in range(24)
        ],
    )
    assert_rows_equal(
        deliveries.clock_faults(silver_df).select(
            "tower_id", "reset", "faulty_share", "bad_batches", "fault"
        ),
        [
            (0, 12, 12 / 480, 1, "lasting"),
            *((tower_id, 20, 20 / 480, 0, "stray") for tower_id in range(1, 5)),
        ],
    )


def test_weak_signal_threshold_is_exclusive(spark):
    readings = (
        make_hourly_readings(1, [0, 1, 3], signal=-110.01)
        + make_hourly_readings(1, [2], signal=-110)
        + make_hourly_readings(2, [23, 24], signal=-120)
    )
    assert_rows_equal(
        towers.weak_signal_episodes(make_history(spark, readings)),
        [
            (1, hour(0), hour(2), 2, -110.01, 2.0),
            (2, hour(23), hour(25), 2, -120.0, 2.0),
        ],
    )


def test_volume_ties_at_four_decimals_resolve_to_earliest_hour_or_lowest_tower_id(
    spark,
):
    history = make_history(
        spark,
        make_hourly_readings(1, [3], volume=5)
        + make_hourly_readings(2, [7], volume=5.00004)
        + make_hourly_readings(3, [9], volume=4.9999),
    )
    assert_rows_equal(
        regions.busy_hours(history).select("busy_hour", "busy_volume_mb"), [(3, 5.0)]
    )
    assert_rows_equal(
        regions.top_towers(history, count=2).select("rank", "tower_id"),
        [(1, 1), (2, 2)],
    )


def test_region_named_all_does_not_collide_with_network_total(spark):
    history = make_history(
        spark,
        make_hourly_readings(1, [0], "ALL", volume=1024)
        + make_hourly_readings(1, [24], volume=2048)
        + make_hourly_readings(2, [24]),
    )
    period_df = (
        regions.kpi_rollup(history)
        .filter("grain = 'period'")
        .select("scope", "region", "readings", "towers")
    )
    assert_rows_equal(
        period_df,
        [("region", "ALL", 1, 1), ("region", "NORTH", 2, 2), ("network", "ALL", 3, 2)],
    )
    assert_rows_equal(
        regions.hourly_grid(history)
        .filter("towers > 0")
        .select("north_mb", "other_mb", "towers"),
        [(0.0, 1024.0, 1), (2049.0, 0.0, 2)],
    )


def test_traffic_trend_requires_full_week_and_zero_fills_missing_days(spark):
    history = make_history(
        spark,
        make_hourly_readings(
            1, [24 * n for n in (0, 2, 3, 4, 5, 6, 7, 8)], volume=7 * 1024
        ),
    )
    trend_df = regions.traffic_trend(history).filter(
        f"region = 'NORTH' AND date >= '{day(5)}'"
    )
    assert_rows_equal(
        trend_df.select("date", "avg_7d_gb", "week_ratio", "running_gb"),
        [
            (day(5), None, None, 35.0),
            (day(6), 6.0, None, 42.0),
            (day(7), 6.0, 1.0, 49.0),
            (day(8), 7.0, None, 56.0),
        ],
    )


def test_traffic_at_exactly_double_or_half_baseline_is_not_anomalous(spark):
    volume_by_day = {0: 4, 1: 8, 2: 2, 3: 4, 4: 8.5, 7: 4, 8: 1.5}
    history = make_history(
        spark,
        [
            row
            for n, volume in volume_by_day.items()
            for row in make_hourly_readings(1, [24 * n], volume=volume)
        ],
    )
    assert_rows_equal(
        regions.traffic_anomalies(history).select("hour_start", "kind"),
        [(hour(96), "surge"), (hour(192), "drop")],
    )


def test_signal_histogram_floors_negative_values(spark):
    history = make_history(
        spark,
        [
            (n, "N", at(), signal, 1)
            for n, signal in enumerate([-110, -110.5, -105.01, 0])
        ],
    )
    assert_rows_equal(
        regions.signal_histogram(history).select(
            "band_start", "readings", "cumulative_share"
        ),
        [(-115, 1, 0.25), (-110, 2, 0.75), (0, 1, 1.0)],
    )


def test_repair_regions_prefers_forward_fill_over_backward_fill(spark):
    readings = (
        make_hourly_readings(1, [0], "NONE")
        + make_hourly_readings(1, [30], "EAST")
        + make_hourly_readings(1, [50], "")
        + make_hourly_readings(1, [51], "WEST")
    )
    assert_rows_equal(
        placement.repair_regions(
            make_history(spark, readings + make_hourly_readings(2, [0], "NONE"))
        ).drop("region"),
        [
            (1, at(), "EAST", "later"),
            (1, at(hours=50), "EAST", "earlier"),
            (2, at(), None, "none"),
        ],
    )


def test_late_duplicate_and_wrong_epoch_unit_readings_are_classified_and_restated(
    spark, lake
):
    rows = [
        (BASE_DATE, 1, "NORTH", at(), -70, 1),
        (day(1), 1, "NONE", at(), -70, 2),
        (day(1), 1, "NONE", at() * 1_000 + 999, -70, 4),
        (day(1), 1, "WEST", at(1) * 1_000_000, -70, 8),
        (day(1), 2, "WEST", at(-7) * 1_000, -70, 16),
    ]
    silver_df = make_silver_df(spark, rows)
    assert_rows_equal(
        deliveries.late_arrivals(silver_df).select("processing_date", "delay_days"),
        [(BASE_DATE, 0), (day(1), 1)],
    )
    assert_rows_equal(
        deliveries.cross_batch_duplicates(silver_df),
        [(1, at(), 2, BASE_DATE, day(1), True, 1.0)],
    )
    assert_rows_equal(
        deliveries.repair_epoch_units(silver_df).select(
            "unit", "repaired_time", "already_present"
        ),
        [("ms", hour(0), True), ("us", hour(24), False), ("unknown", None, False)],
    )
    restatement.write_restatement(
        lake, make_silver_df(spark, [(day(9), 1, "EAST", at(9), -70, 1)])
    )
    assert_rows_equal(
        restatement.write_restatement(lake, silver_df),
        [
            (BASE_DATE, "NORTH", 1, 1.0, 0, 0.0),
            (BASE_DATE, "NONE", 1, 2.0, 0, 0.0),
            (BASE_DATE, "WEST", 0, 0.0, 1, 2.0),
            (day(1), "WEST", 0, 0.0, 1, 8.0),
        ],
    )
    assert collect_sorted_rows(
        History.settle(silver_df).readings.select("data_volume_mb")
    ) == [(2.0,)]


def test_duplicates_type_errors_and_region_spellings_are_counted_per_batch(spark):
    rows = [
        (1, " north", at(), -70, 1),
        ("1.0", "NORTH", at(), -70, 1),
        (2, "NA", at(), -70, 1),
        (2, None, at(), -71, 1),
    ]
    bronze_df = make_bronze_df(
        spark,
        [*((BASE_DATE, *row) for row in rows), (day(1), "T1", "NORTH", "NA", "3f", 1)],
    )
    assert_rows_equal(
        batches.count_duplicates(bronze_df),
        [(BASE_DATE, 2, 2, 1, 2), (day(1), 0, 0, 0, 0)],
    )
    assert_rows_equal(
        columns.check_type_conformance(bronze_df)
        .filter(f"processing_date = '{day(1)}'")
        .drop("processing_date"),
        [
            ("tower_id", 1, 1, "T1"),
            ("timestamp", 0, 0, None),
            ("signal_strength", 1, 1, "3f"),
            ("data_volume_mb", 1, 0, None),
        ],
    )
    assert_rows_equal(
        columns.profile_region_spellings(bronze_df).select(
            "raw_region", "region", "readings", "towers"
        ),
        [
            (" north", "NORTH", 1, 1),
            ("NORTH", "NORTH", 2, 1),
            ("NA", "NONE", 1, 1),
            ("", "NONE", 1, 1),
        ],
    )
    profile_df = columns.profile_raw_text(bronze_df).filter(
        f"processing_date = '{BASE_DATE}' AND column_name = 'region'"
    )
    assert_rows_equal(
        profile_df.drop("processing_date", "column_name"), [(1, 3, 6, " north", 1)]
    )
    silver_df = make_silver_df(
        spark,
        [
            (BASE_DATE, 1, "NORTH", at(), -70, 1),
            (day(1), 1, "NORTH", at() * 1_000, -70, 1),
        ],
    )
    assert_rows_equal(
        batches.check_region_coverage(gold.aggregate_hourly(silver_df), silver_df),
        [
            (BASE_DATE, 1, 1, ["EAST", "SOUTH", "WEST"]),
            (day(1), 0, 0, ["EAST", "NORTH", "SOUTH", "WEST"]),
        ],
    )


def test_tower_scorecard_counts_rejected_rows_by_first_reason(spark):
    measurements = [(-70, 1), (-70, 1), (99, -1), (99, 1), (None, -1)]
    bronze_df = make_bronze_df(
        spark,
        [(BASE_DATE, 1, "N", at(), *values) for values in measurements]
        + [(BASE_DATE, "1.0", "N", at(1), -150, 0)],
    )
    assert_rows_equal(
        senders.build_tower_scorecard(bronze_df), [(1, 6, 1, 1, 1, 1, 2, 100 / 3)]
    )


def test_schema_drift_uses_last_delivered_file_and_request_audit_uses_listing(spark):
    headers = {0: HEADER, 1: None, 3: "region,tower_id,timestamp,signal_strength,extra"}
    file_rows = [
        (daily_file_name_of(day(n)), len(header or ""), NOW, header)
        for n, header in headers.items()
    ]
    files_df = create_small_df(spark, file_rows, FILES_SCHEMA)
    assert_rows_equal(
        files.detect_schema_drift(files_df),
        [
            (BASE_DATE, None, [], [], False),
            (day(3), BASE_DATE, ["extra"], ["data_volume_mb"], True),
        ],
    )
    run_dates = ["2025-11-3", "20251103", "20251104", "20251105", "20251131"]
    requests_df = create_small_df(
        spark, enumerate(run_dates), "request_id bigint, run_date string"
    )
    assert_rows_equal(
        files.audit_requests(requests_df, files_df).select("request_id", "status"),
        [*enumerate(["ok", "ok", "empty", "missing", "bad_date"])],
    )
    assert_rows_equal(
        files.build_manifest(requests_df).drop("source_file"),
        [(BASE_DATE, 2), (day(1), 1), (day(2), 1)],
    )


def test_table_check_matches_column_names_exactly(spark):
    rows = [(size, "x", None) for size in (1.0, 2.0, 3.0, 4.0, 9.0, -0.5, float("nan"))]
    df = create_small_df(spark, rows, "a double, b string, c int").toDF(
        "size.mb", "Name", "name"
    )
    check = TableCheck(
        df,
        ["Name", "NAME"],
        ["name", "size.mb"],
        "size.mb",
        Settings(iqr_multiplier=1.5),
    )
    assert check.missing_columns() == ["NAME"]
    assert_rows_equal(
        check.report(),
        [
            ("Name", False, None, None, None, None, None),
            ("NAME", True, None, None, None, None, None),
            ("name", False, 7, 100.0, True, None, None),
            ("size.mb", False, 1, 100 / 7, True, 7.5, 3),
        ],
    )
    assert (check.anomalies().columns, check.anomalies().count()) == (df.columns, 3)
    assert TableCheck(df, [], outlier_column="name").anomalies().count() == 0
