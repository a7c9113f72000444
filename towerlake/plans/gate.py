"""Pre-load quality gate that combines all checks on each day's file into a single verdict."""

import logging
from collections.abc import Iterable
from dataclasses import dataclass
from datetime import date, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    collect_list,
    count,
    greatest,
    inline,
    lit,
    sort_array,
    struct,
    when,
)

from towerlake.errors import LoadError
from towerlake.functions import utc
from towerlake.functions.constants import is_one_of
from towerlake.operators import bronze, cleaning
from towerlake.quality import batches, columns, files
from towerlake.schemas import BATCH_COLUMN, NUMERIC_COLUMNS
from towerlake.settings import DEFAULT_SETTINGS, Settings
from towerlake.sources.lake import Lake
from towerlake.sources.landing import Landing
from towerlake.sources.scratch import create_small_df

logger = logging.getLogger(__name__)

CRITICAL = "critical"
WARNING = "warning"


@dataclass(frozen=True)
class QualityGateResult:
    """The result of a quality gate run.

    Attributes:
        verdicts: ``fail``, ``warn`` or ``pass`` for each day, with the names of its failed checks.
        failed: Maps each failed day to the critical check that it failed. Warnings are non-blocking.
    """

    verdicts: DataFrame
    failed: dict[date, str]

    def raise_for_failures(self) -> None:
        """Raise `LoadError` if any day failed, listing each failed day and its cause."""
        if self.failed:
            raise LoadError(
                "; ".join(f"{day}: {cause}" for day, cause in self.failed.items())
            )


def run_quality_gate(
    lake: Lake,
    landing: Landing,
    dates: Iterable[date],
    settings: Settings = DEFAULT_SETTINGS,
    now: datetime | None = None,
) -> QualityGateResult:
    """Validate the files for the given dates, write a timestamped row per check and return the verdicts."""
    dates = sorted(set(dates))
    lake.gate_checks.replace(
        evaluate_checks(landing, dates, settings).withColumn(
            "checked_at", utc.write_timestamp(now)
        ),
        dates,
    )
    checks_df = lake.gate_checks.read(dates)
    critical_df = checks_df.filter(
        ~col("passed") & (col("severity") == CRITICAL)
    ).select(BATCH_COLUMN, "check")
    failures = dict(sorted(critical_df.collect()))
    for day, cause in failures.items():
        logger.warning("%s fails the gate: %s", day, cause)
    return QualityGateResult(verdicts(checks_df), failures)


def evaluate_checks(
    landing: Landing, dates: list[date], settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return one row per day and evaluated check. A critical failure skips the day's remaining checks."""
    dates_df = create_small_df(
        landing.files.sparkSession, [(day,) for day in dates], f"{BATCH_COLUMN} date"
    )
    profile_df = files.with_file_status(dates_df, landing.files).join(
        _profile_file_contents(landing, dates, settings), BATCH_COLUMN, "left"
    )
    status = col("status")
    is_usable = status == "usable"
    results = array(
        _check_result("missing", CRITICAL, status == "missing"),
        _check_result("empty", CRITICAL, when(status != "missing", status == "empty")),
        _check_result("unreadable", CRITICAL, when(status == "unreadable", True)),
        _check_result(
            "bad_schema",
            CRITICAL,
            when(status.isin("bad_schema", "usable"), ~is_usable),
        ),
        _check_result(
            "bad_type", WARNING, when(is_usable, col("bad_type").eqNullSafe(True))
        ),
        _check_result(
            "null_rate", WARNING, when(is_usable, col("null_rate").eqNullSafe(True))
        ),
        _check_result(
            "stale",
            WARNING,
            when(is_usable, batches.is_stale(col("lag_days"), settings)),
        ),
    )
    return profile_df.select(BATCH_COLUMN, inline(results)).filter(
        col("passed").isNotNull()
    )


def verdicts(checks_df: DataFrame) -> DataFrame:
    """Aggregate `evaluate_checks` output into one verdict per day."""
    is_failed = ~col("passed")
    verdict = when(bool_or(is_failed & (col("severity") == CRITICAL)), "fail").when(
        bool_or(is_failed), "warn"
    )
    return checks_df.groupBy(BATCH_COLUMN).agg(
        verdict.otherwise("pass").alias("verdict"),
        sort_array(collect_list(when(is_failed, col("check")))).alias("reasons"),
    )


def _check_result(name: str, severity: str, is_failed: Column) -> Column:
    return struct(
        lit(name).alias("check"),
        lit(severity).alias("severity"),
        (~is_failed).alias("passed"),
    )


def _profile_file_contents(
    landing: Landing, dates: list[date], settings: Settings
) -> DataFrame:
    """Profile the usable files in a single scan. Files with no rows are omitted from the result."""
    usable_files_df = bronze.classify_daily_files(landing.files).filter(
        (col("status") == "usable") & is_one_of(BATCH_COLUMN, dates)
    )
    typed_df = cleaning.typed(
        bronze.parse_bronze_rows(landing.lines, usable_files_df), keep_raw=True
    )
    profile_df = typed_df.groupBy(BATCH_COLUMN).agg(
        count("*").alias("rows"),
        *columns.null_counts(),
        bool_or(greatest(*map(columns.is_unreadable, NUMERIC_COLUMNS))).alias(
            "bad_type"
        ),
        batches.lag_days().alias("lag_days"),
    )
    has_high_null_rate = columns.exceeds_null_threshold(
        columns.max_null_count(), col("rows"), settings
    )
    return profile_df.select(
        BATCH_COLUMN, "bad_type", has_high_null_rate.alias("null_rate"), "lag_days"
    )
