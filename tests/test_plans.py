"""Test the physical plans that process readings: what they scan and how often they shuffle."""

import re

import pytest

from tests.builders import BASE_DATE, at, day, make_bronze_df
from tests.spying import parquet_writes
from towerlake.analytics import availability, deliveries, placement, towers
from towerlake.operators import bronze, cleaning, gold, joins
from towerlake.operators.verdicts import RowValidation
from towerlake.plans import quality_records, stages
from towerlake.quality import batches, outliers
from towerlake.queries import steps
from towerlake.queries.dataset import Dataset
from towerlake.sources.tables import ExternalTable


@pytest.fixture
def data(spark, data_dir):
    return Dataset(spark, data_dir)


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def count_shuffles(plan):
    return len(re.findall(r"^\(\d+\) Exchange", plan, re.MULTILINE))


def get_scanned_columns(plan):
    return {
        name
        for schema in re.findall(r"ReadSchema: struct<(.*)>", plan)
        for name in re.findall(r"(\w+):", schema)
    }


def count_raw_scans(column, plans):
    scans = [line for plan in plans for line in plan.splitlines() if "FileScan" in line]
    return sum(
        f"{column}:string" in scan.rpartition("ReadSchema")[2] and "reason" not in scan
        for scan in scans
    )


def test_bronze_parsing_does_not_shuffle(data, plan_of):
    landing = data.landing()
    assert (
        count_shuffles(
            plan_of(
                bronze.parse_bronze_rows(
                    landing.lines, bronze.select_delivered_files(landing.files)
                )
            )
        )
        == 0
    )


def test_row_validation_does_not_shuffle_with_few_duplicates(data, plan_of):
    assert count_shuffles(plan_of(RowValidation(data.raw_readings()).rows())) == 0


def test_filtering_does_not_reparse_raw_strings(data, plan_of):
    typed_plan, valid_plan = (
        plan_of(step(data.raw_readings()))
        for step in (cleaning.typed, cleaning.valid_rows)
    )
    assert valid_plan.count("RLIKE") == typed_plan.count("RLIKE")


def test_hourly_totals_use_partial_aggregation_and_prune_lineage_columns(data, plan_of):
    plan = plan_of(gold.aggregate_hourly(cleaning.silver_rows(data.raw_readings())))
    assert count_shuffles(plan) == 2
    assert "partial_min_by" in plan and "partial_sum" in plan
    assert not get_scanned_columns(plan) & {"source_file", "ingestion_timestamp"}


@pytest.mark.parametrize(
    "query", [steps.dedup_keep_first, steps.gold_hourly, steps.gold_daily]
)
def test_deduplication_does_not_sort(spark, data_dir, plan_of, query):
    assert "Sort" not in plan_of(query(spark, data_dir))


def test_duplicates_are_counted_in_one_scan_without_sorting(data, plan_of):
    plan = plan_of(batches.count_duplicates(data.raw_readings()))
    assert plan.count("ReadSchema") == 1 and "Sort" not in plan


def test_outage_gaps_are_filtered_per_day_before_the_second_shuffle(data, plan_of):
    plan = plan_of(availability.outage_gaps(data.settled_history()))
    assert count_shuffles(plan) == 2 and "Aggregate" not in plan
    assert re.search(r"Condition : \(isnull\(resumes", plan)


def test_single_column_check_prunes_unused_columns(data, plan_of):
    plan = plan_of(outliers.estimate_batch_fences(data.raw_readings()))
    assert get_scanned_columns(plan) == {"processing_date", "data_volume_mb"}


def test_daily_summary_reuses_history_shuffle_and_pushes_down_period_filter(
    data, plan_of
):
    plan = plan_of(towers.daily_summary(data.settled_history()))
    assert count_shuffles(plan) == 1
    assert re.search(r"PushedFilters: .*GreaterThanOrEqual\(event_time", plan)
    assert "region" not in get_scanned_columns(plan)


@pytest.mark.parametrize(
    "analysis",
    [towers.stuck_value_runs, placement.region_history, placement.repair_regions],
)
def test_cross_day_analysis_scans_history_once(data, plan_of, analysis):
    result_df = analysis(data.settled_history())
    result_df.collect()
    final_plan = plan_of(result_df).partition("== Initial Plan ==")[0]
    assert final_plan.count("Scan parquet") == 1


def test_stage_reads_only_requested_partitions(spark, lake):
    stages.ingest_rows(
        lake,
        make_bronze_df(
            spark, [(batch, 1, "N", at(), -70, 1) for batch in (BASE_DATE, day(1))]
        ),
    )
    assert all(
        f"processing_date={BASE_DATE}" in file
        for file in lake.bronze.read([BASE_DATE]).inputFiles()
    )


@pytest.mark.parametrize(
    "broadcast_rows", [1_000_000, 0], ids=["few repeats", "many repeats"]
)
def test_cleaning_scans_raw_data_twice_and_shuffles_and_writes_each_row_once(
    data, lake, monkeypatch, broadcast_rows
):
    monkeypatch.setattr(joins, "BROADCAST_ROWS", broadcast_rows)
    raw_table = ExternalTable(data.raw_readings())
    with parquet_writes() as writes:
        stages.build_silver(lake, raw_table.partitions(), source=raw_table)
    plans = [write.plan for write in writes]
    assert count_raw_scans("data_volume_mb", plans) == 2
    assert (
        sum(
            len(re.findall("REBALANCE|REPARTITION", plan))
            for plan in plans
            if "anomalies_sample" not in plan
        )
        <= 1
    )
    assert [write.rows for write in writes if "source_order" in write.columns] == [
        raw_table.rows.count()
    ]


def test_standalone_quality_report_does_not_materialize_its_input(data, lake):
    with parquet_writes() as writes:
        quality_records.write_quality_reports(lake, data.raw_readings())
    value_counts_write, report_write = writes
    assert value_counts_write.columns == ["processing_date", "value", "copies"]
    assert report_write.rows == len(lake.quality_reports.partitions())
    assert (
        count_raw_scans("tower_id", [value_counts_write.plan, report_write.plan]) == 2
    )


def test_epoch_unit_repair_filters_history_with_broadcast_semi_join(data, plan_of):
    plan = plan_of(deliveries.repair_epoch_units(data.reading_history()))
    semi_join_subtree = plan.partition("\n\n")[0].partition(
        "BroadcastHashJoin LeftSemi"
    )[2]
    assert semi_join_subtree and not re.search(r"\bExchange", semi_join_subtree)
    assert re.search(r"PushedFilters: .*GreaterThanOrEqual\(timestamp", plan)
