"""Standalone writers that populate the lake's quality tables from raw rows without running a load.

Each function overwrites the batches present in the input and returns the full table.
"""

from datetime import datetime

from pyspark.sql import DataFrame

from towerlake import tasks
from towerlake.operators import bronze
from towerlake.operators.verdicts import RowValidation, select_rejected_rows
from towerlake.quality import batches
from towerlake.quality.report import build_bronze_report
from towerlake.settings import DEFAULT_SETTINGS, Settings
from towerlake.sources.lake import Lake
from towerlake.sources.scratch import intermediate_tables
from towerlake.sources.tables import collect_batch_dates


def write_quality_reports(
    lake: Lake,
    raw_df: DataFrame,
    settings: Settings = DEFAULT_SETTINGS,
    now: datetime | None = None,
) -> DataFrame:
    """Write one quality report per batch."""
    missing_columns = dict.fromkeys(
        collect_batch_dates(raw_df), bronze.missing_columns(raw_df)
    )
    with intermediate_tables():
        lake.quality_reports.replace(
            build_bronze_report(
                bronze.to_bronze_schema(raw_df), missing_columns, settings, now
            ),
            missing_columns,
        )
    return lake.quality_reports.read()


def write_quarantine(
    lake: Lake, raw_df: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Write rejected rows to the quarantine table, with their raw values and reject reason."""
    with intermediate_tables():
        validation = RowValidation(bronze.to_bronze_schema(raw_df), settings)
        rejected_df = tasks.with_concurrent_writers(
            select_rejected_rows(validation.rows())
        )
        lake.quarantine.replace(
            rejected_df, collect_batch_dates(raw_df), clustered=validation.needs_shuffle
        )
    return lake.quarantine.read()


def write_quality_metrics(
    lake: Lake, raw_df: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Write each batch's quality metrics to the history table used by `batches.compute_metric_trend`."""
    lake.quality_metrics.replace(
        batches.unpivot_metrics(batches.row_counts(raw_df, settings)),
        collect_batch_dates(raw_df),
    )
    return lake.quality_metrics.read()
