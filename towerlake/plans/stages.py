"""Load stages. Each reads stored batches, overwrites them in the next layer and records the result in the load log.

Each stage processes any number of dates in one Spark job and is idempotent per date.
"""

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, field, replace
from datetime import date, datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from towerlake import tasks
from towerlake.errors import MissingColumnsError
from towerlake.functions import utc
from towerlake.functions.constants import is_one_of
from towerlake.operators import bronze, cleaning, gold
from towerlake.operators.verdicts import RowValidation
from towerlake.plans.concurrency import run_concurrently
from towerlake.quality.load_checks import load_checks
from towerlake.quality.report import build_quality_report
from towerlake.schemas import BATCH_COLUMN
from towerlake.settings import DEFAULT_SETTINGS, Settings
from towerlake.sources.lake import Lake
from towerlake.sources.landing import Landing
from towerlake.sources.load_log import Failure, Stage
from towerlake.sources.scratch import intermediate_tables, create_small_df
from towerlake.sources.tables import (
    ExternalTable,
    JointWrite,
    PartitionedTable,
    collect_batch_dates,
)

_REJECTED_STATUSES = ("missing", "empty", "unreadable")


@dataclass(frozen=True)
class StageResult:
    """The result of running a stage.

    Attributes:
        location: Location of the output table, if any.
        row_counts: Row count in the output table for each date written.
        failures: Failure details for each rejected date.
        warnings: Checks that raised a warning and their values, for each date with warnings.
    """

    stage: Stage
    location: str | None = None
    row_counts: Mapping[date, int] = field(default_factory=dict)
    failures: Mapping[date, Failure] = field(default_factory=dict)
    warnings: Mapping[date, Mapping[str, float | None]] = field(default_factory=dict)


def validate_files(lake: Lake, landing: Landing, dates: Iterable[date]) -> StageResult:
    """Reject dates whose file is ``missing``, ``empty`` or ``unreadable``. Header-only files pass.

    A file missing required columns is rejected only if it would overwrite a batch that has them all. Otherwise it is
    accepted into bronze.
    """
    files_by_date = {
        file[BATCH_COLUMN]: file
        for file in bronze.classify_daily_files(landing.files).collect()
    }
    statuses = {
        day: files_by_date[day].status if day in files_by_date else "missing"
        for day in dates
    }
    failures = {
        day: Failure(
            Stage.VALIDATE,
            status,
            files_by_date[day].unreadable if day in files_by_date else None,
        )
        for day, status in statuses.items()
        if status in _REJECTED_STATUSES
    }
    missing_columns = {
        day: files_by_date[day].missing_columns
        for day, status in statuses.items()
        if status == "bad_schema"
    }
    failures |= _reject_schema_regressions(lake, missing_columns)
    lake.log.failed(failures)
    return StageResult(Stage.VALIDATE, failures=failures)


def ingest_files(
    lake: Lake,
    landing: Landing,
    dates: Iterable[date] | None = None,
    now: datetime | None = None,
) -> StageResult:
    """Write the delivered files for the given dates (default: all) to bronze as received, regardless of header."""
    files_df = bronze.select_delivered_files(landing.files)
    requested_dates = None if dates is None else set(dates)
    selected_files = [
        file
        for file in files_df.collect()
        if requested_dates is None or file[BATCH_COLUMN] in requested_dates
    ]
    lines_df = landing.lines.filter(
        col("file_name").isin([file.source_file for file in selected_files])
    )
    bronze_df = bronze.parse_bronze_rows(
        lines_df,
        create_small_df(lake.spark, selected_files, files_df.schema.toDDL()),
        now,
    )
    return _write_bronze(
        lake,
        bronze_df,
        {file[BATCH_COLUMN]: file.missing_columns for file in selected_files},
        landing.by_file,
    )


def ingest_rows(lake: Lake, raw_df: DataFrame) -> StageResult:
    """Write raw rows that already have lineage columns to bronze, overwriting the whole batch for each date present.

    Input that is missing required columns never overwrites a batch that has them all.
    """
    missing_columns = dict.fromkeys(
        collect_batch_dates(raw_df), bronze.missing_columns(raw_df)
    )
    failures = _reject_schema_regressions(lake, missing_columns)
    lake.log.failed(failures)
    accepted_batches = {
        day: names for day, names in missing_columns.items() if day not in failures
    }
    return replace(
        _write_bronze(
            lake, bronze.to_bronze_schema(raw_df), accepted_batches, by_day=False
        ),
        failures=failures,
    )


def build_silver(
    lake: Lake,
    dates: Iterable[date],
    settings: Settings = DEFAULT_SETTINGS,
    now: datetime | None = None,
    source: ExternalTable | None = None,
    skip_incomplete: bool = False,
) -> StageResult:
    """Clean bronze batches into silver, and store their rejected rows and quality reports.

    The raw text is parsed twice: once to find duplicates and once to validate every row. Each row is then written once,
    to silver or quarantine, and the report is built from those files. Nothing is published until all writes finish.

    Args:
        source: Table to read the batches from instead of the lake's bronze table.
        skip_incomplete: Fail only the batches that are missing required columns. They get a report but no silver rows.

    Raises:
        MissingBatchError: A date is not in bronze.
        MissingColumnsError: A batch is missing required columns and ``skip_incomplete`` is False.
    """
    dates = sorted(set(dates))
    bronze_df = (source or lake.bronze).read(dates)
    missing_columns = (
        dict.fromkeys(dates, bronze.missing_columns(bronze_df))
        if source
        else _read_logged_missing_columns(lake, dates)
    )
    incomplete_batches = {day: names for day, names in missing_columns.items() if names}
    complete_dates = [day for day in dates if day not in incomplete_batches]

    with lake.log.attempt(Stage.SILVER, dates), intermediate_tables():
        if incomplete_batches and not skip_incomplete:
            raise MissingColumnsError(incomplete_batches)
        row_count = (
            None if source else sum(lake.bronze.row_counts(complete_dates).values())
        )
        _clean_batches(
            lake,
            bronze_df,
            row_count,
            missing_columns,
            settings,
            now,
            by_day=source is None or len(dates) == 1,
        )

    failures = {
        day: _bad_schema_failure(Stage.SILVER, names)
        for day, names in incomplete_batches.items()
    }
    lake.log.failed(failures)
    return _finalize_stage(lake, Stage.SILVER, lake.silver, complete_dates, failures)


def build_gold_hourly(
    lake: Lake,
    dates: Iterable[date],
    now: datetime | None = None,
    source: ExternalTable | None = None,
) -> StageResult:
    """Aggregate silver batches by hour and region.

    Args:
        source: Table to read the batches from instead of the lake's silver table.

    Raises:
        MissingBatchError: A date is not in silver.
    """
    dates = sorted(set(dates))
    hourly_df = gold.aggregate_hourly((source or lake.silver).read(dates))
    with lake.log.attempt(Stage.GOLD_HOURLY, dates):
        lake.gold_hourly.replace(
            hourly_df.withColumn("load_timestamp", utc.write_timestamp(now)), dates
        )
    return _finalize_stage(lake, Stage.GOLD_HOURLY, lake.gold_hourly, dates, {})


def build_gold_daily(
    lake: Lake,
    dates: Iterable[date],
    now: datetime | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> StageResult:
    """Roll up stored hourly totals to daily totals, and write load checks for batches that have a quality report.

    Raises:
        MissingBatchError: A date has no hourly totals.
    """
    dates = sorted(set(dates))
    daily_df = gold.aggregate_daily(lake.gold_hourly.read(dates))
    with lake.log.attempt(Stage.GOLD_DAILY, dates):
        lake.gold_daily.replace(
            daily_df.withColumn("load_timestamp", utc.write_timestamp(now)), dates
        )
        warnings = _write_load_checks(lake, dates, settings, now)
    return replace(
        _finalize_stage(lake, Stage.GOLD_DAILY, lake.gold_daily, dates, {}),
        warnings=warnings,
    )


def _clean_batches(
    lake: Lake,
    raw_df: DataFrame,
    row_count: int | None,
    missing_columns: Mapping[date, Sequence[str]],
    settings: Settings,
    now: datetime | None,
    by_day: bool,
) -> None:
    """Write silver, quarantine and reports. Batches missing required columns are only counted for their report."""
    complete_dates = [day for day, names in missing_columns.items() if not names]
    is_complete = is_one_of(BATCH_COLUMN, complete_dates)
    validation, extra_column_names = run_concurrently(
        lake.spark,
        lambda: RowValidation(
            bronze.to_bronze_schema(raw_df.filter(is_complete)), settings, row_count
        ),
        lambda: (
            bronze.get_extra_column_names(raw_df.filter(is_complete))
            if complete_dates
            else ()
        ),
    )
    is_accepted = col("reason").isNull()
    tables = {"kept": lake.silver, "rejected": lake.quarantine}
    validated_df = cleaning.mark_unrepaired(
        validation.rows(gather_batches=not by_day)
    ).drop("malformed")
    extra_columns = {
        name: when(is_accepted, expr)
        for name, expr in lake.silver.add_columns(extra_column_names).items()
    }
    routed_df = validated_df.withColumns(
        {**extra_columns, "outcome": when(is_accepted, "kept").otherwise("rejected")}
    )
    with JointWrite(
        tasks.with_concurrent_writers(routed_df), "outcome", tables, complete_dates
    ) as joint_write:
        written_df = tasks.with_small_shuffle_partitions(
            joint_write.read().select(validated_df.columns), validation.size
        )
        if len(complete_dates) < len(missing_columns):
            written_df = written_df.unionByName(
                raw_df.filter(~is_complete).select(BATCH_COLUMN),
                allowMissingColumns=True,
            )
        report_df = _repartition_by_batch(
            build_quality_report(written_df, missing_columns, settings, now),
            len(missing_columns),
        )
        staged_reports = lake.quality_reports.stage(
            report_df, missing_columns, clustered=True
        )
        staged_silver, staged_quarantine = map(joint_write.hand_over, tables)
    lake.silver.publish(staged_silver, replacing=complete_dates)
    lake.quarantine.publish(staged_quarantine, replacing=complete_dates)
    lake.quality_reports.publish(staged_reports, replacing=missing_columns)


def _write_load_checks(
    lake: Lake, dates: list[date], settings: Settings, now: datetime | None
) -> dict:
    report_dates = set(dates).intersection(lake.quality_reports.partitions())
    if not report_dates:
        return {}
    checks_df = load_checks(
        lake.quality_reports.read(report_dates),
        lake.gold_daily.read(report_dates),
        settings,
    )
    check_rows, warnings = checks_df.collect(), {}
    output_df = _repartition_by_batch(
        create_small_df(lake.spark, check_rows, checks_df.schema.toDDL()),
        len(report_dates),
    )
    lake.load_checks.replace(
        output_df.withColumn("checked_at", utc.write_timestamp(now)),
        report_dates,
        clustered=True,
    )
    for day, metric, value, warn in check_rows:
        if warn:
            warnings.setdefault(day, {})[metric] = value
    return warnings


def _repartition_by_batch(df: DataFrame, batch_count: int) -> DataFrame:
    """Parallelize writes of small batches. Spark would use one task, even though file creation dominates the cost."""
    return df.repartition(
        max(1, min(batch_count, df.sparkSession.sparkContext.defaultParallelism)),
        BATCH_COLUMN,
    )


def _reject_schema_regressions(
    lake: Lake, missing_columns: Mapping[date, Sequence[str]]
) -> dict[date, Failure]:
    """Return failures for dates whose delivery is missing required columns while the stored bronze batch has them all."""
    at_risk_dates = [
        day
        for day, names in missing_columns.items()
        if names and lake.bronze.holds(day)
    ]
    logged_missing_columns = (
        _read_logged_missing_columns(lake, at_risk_dates) if at_risk_dates else {}
    )
    return {
        day: _bad_schema_failure(Stage.VALIDATE, missing_columns[day])
        for day in at_risk_dates
        if not logged_missing_columns[day]
    }


def _bad_schema_failure(stage: Stage, column_names: Sequence[str]) -> Failure:
    return Failure(stage, "bad_schema", f"lacks {', '.join(column_names)}")


def _write_bronze(
    lake: Lake,
    df: DataFrame,
    missing_columns: Mapping[date, Sequence[str]],
    by_day: bool,
) -> StageResult:
    """Overwrite bronze batches, skipping the shuffle if the rows are already clustered by date."""
    dates = sorted(missing_columns)
    with lake.log.attempt(Stage.BRONZE, dates):
        lake.bronze.replace(tasks.with_concurrent_writers(df), dates, clustered=by_day)
    row_counts = lake.bronze.row_counts(dates)
    lake.log.finished(Stage.BRONZE, row_counts, missing_columns)
    return StageResult(Stage.BRONZE, lake.bronze.location, row_counts)


def _read_logged_missing_columns(
    lake: Lake, dates: list[date]
) -> dict[date, list[str]]:
    """Read each date's missing columns from the load log. Bronze fills them with nulls, so only the log records them."""
    progress = lake.log.progress()
    return {
        day: progress[day].missing_columns if day in progress else [] for day in dates
    }


def _finalize_stage(
    lake: Lake,
    stage: Stage,
    table: PartitionedTable,
    dates: list[date],
    failures: Mapping[date, Failure],
) -> StageResult:
    row_counts = table.row_counts(dates)
    lake.log.finished(stage, row_counts)
    return StageResult(stage, table.location, row_counts, failures)
