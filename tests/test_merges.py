"""Tests for tables that are updated incrementally by merging batches."""

from tests.builders import BASE_DATE, at, day, make_silver_df
from tests.compare import assert_rows_equal
from towerlake.functions import utc
from towerlake.plans.current_readings import CurrentReadings
from towerlake.plans.event_date_totals import EventDateTotals


def test_upsert_keeps_latest_batch_regardless_of_merge_order(spark, lake):
    out_of_range_epoch = at() * 1_000
    earlier_df = make_silver_df(
        spark,
        [
            (BASE_DATE, 1, "NORTH", at(), -70, 1),
            (BASE_DATE, 2, "NORTH", at(-40), -70, 2),
        ],
    )
    later_df = make_silver_df(
        spark,
        [
            (day(2), 1, "SOUTH", at(), -80, 3),
            (day(2), 1, "SOUTH", out_of_range_epoch, -80, 4),
        ],
    )
    corrected_df = make_silver_df(
        spark, [(day(2), 1, "SOUTH", out_of_range_epoch, -80, 5)]
    )
    current_readings = CurrentReadings(lake)
    for silver_df in (later_df, earlier_df, earlier_df, corrected_df):
        current_readings.merge(silver_df)
    assert_rows_equal(
        current_readings.read(),
        [
            (1, at(), "SOUTH", -80.0, 3.0, day(2), BASE_DATE),
            (1, out_of_range_epoch, "SOUTH", -80.0, 5.0, day(2), day(2)),
            (2, at(-40), "NORTH", -70.0, 2.0, BASE_DATE, BASE_DATE),
        ],
    )


def test_remerging_batch_replaces_its_contribution_to_totals(spark, lake):
    first_batch_rows = [
        (BASE_DATE, 1, "NORTH", at(), -60, 1),
        (BASE_DATE, 2, "NORTH", at(), -60, 1),
    ]
    second_batch_rows = [
        (day(1), 3, "NORTH", at(), -90, 4),
        (day(1), 3, "NORTH", at(1), -70, 8),
    ]
    totals = EventDateTotals(lake)
    for rows, batch_date in (
        (first_batch_rows, BASE_DATE),
        (second_batch_rows, day(1)),
        (second_batch_rows, day(1)),
    ):
        totals.merge(make_silver_df(spark, rows), [batch_date])
    total_with_late_reading = (BASE_DATE, "NORTH", 6.0, -70.0, 3, -90.0, -60.0, 2, 1)
    assert_rows_equal(
        totals.read(),
        [total_with_late_reading, (day(1), "NORTH", 8.0, -70.0, 1, -70.0, -70.0, 1, 0)],
    )

    totals.merge(make_silver_df(spark, second_batch_rows[:1]), [day(1)])
    assert_rows_equal(totals.read(), [total_with_late_reading])


def test_clock_skewed_dates_share_partition_without_overwriting_rows(spark, lake):
    colliding_offsets = [cycle * utc.DAY_BUCKETS for cycle in range(-20, 20)]
    current_readings = CurrentReadings(lake)
    totals = EventDateTotals(lake)
    for batch_date, day_offsets in ((BASE_DATE, colliding_offsets), (day(1), [0])):
        silver_df = make_silver_df(
            spark,
            [(batch_date, 1, "NORTH", at(offset), -70, 1) for offset in day_offsets],
        )
        current_readings.merge(silver_df)
        totals.merge(silver_df, [batch_date])
    assert (
        len(current_readings.table.partitions()) == len(totals.totals.partitions()) == 1
    )
    assert_rows_equal(
        current_readings.read().select("timestamp", "processing_date"),
        [(at(n), day(int(n == 0))) for n in colliding_offsets],
    )
    assert_rows_equal(
        totals.read().select("date", "batches"),
        [(day(n), 1 + (n == 0)) for n in colliding_offsets],
    )
