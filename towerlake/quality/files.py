"""Check that the expected source files exist, follow the naming convention and have the expected schema."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_distinct,
    array_except,
    array_remove,
    array_size,
    coalesce,
    col,
    count,
    count_if,
    lag,
    max_by,
    size,
    sort_array,
    struct,
    when,
)

from towerlake.functions import csv_lines, naming
from towerlake.operators import bronze
from towerlake.operators.joins import per_day
from towerlake.schemas import BATCH_COLUMN
from towerlake.sources.landing import Landing
from towerlake.sources.tables import collect_batch_dates


def with_run_date(requests_df: DataFrame) -> DataFrame:
    """Parse each request's ``run_date`` string into a ``processing_date`` column, which is null if parsing fails."""
    return requests_df.withColumn(BATCH_COLUMN, naming.to_run_date(col("run_date")))


def filter_scheduled_requests(requests_df: DataFrame) -> DataFrame:
    """Return scheduled requests, excluding retries and manual runs."""
    return requests_df.filter(col("run_type") == "scheduled")


def get_requested_dates(requests_df: DataFrame) -> list[date]:
    """Return the distinct valid run dates, regardless of the format they were requested in."""
    return collect_batch_dates(with_run_date(requests_df))


def get_latest_requested_date(requests_df: DataFrame) -> date | None:
    """Return the run date of the most recent request that has a valid one."""
    valid_df = with_run_date(requests_df).dropna(subset=BATCH_COLUMN)
    return valid_df.agg(
        max_by(BATCH_COLUMN, struct("requested_at", "request_id"))
    ).first()[0]


def build_manifest(requests_df: DataFrame) -> DataFrame:
    """Return one row per requested date with its expected file name and request count."""
    counts_df = (
        with_run_date(requests_df)
        .dropna(subset=BATCH_COLUMN)
        .groupBy(BATCH_COLUMN)
        .agg(count("*").alias("requests"))
    )
    return counts_df.select(
        BATCH_COLUMN,
        naming.daily_file_name(col(BATCH_COLUMN)).alias("source_file"),
        "requests",
    )


def audit_requests(requests_df: DataFrame, files: DataFrame) -> DataFrame:
    """Report each request's file as ``ok``, ``missing`` or ``empty``, or ``bad_date`` if its run date is invalid."""
    expected_df = with_run_date(requests_df).withColumn(
        "source_file", naming.daily_file_name(col(BATCH_COLUMN))
    )
    file_sizes_df = bronze.classify_daily_files(files).select(
        "source_file", "size_bytes"
    )
    status = (
        when(col(BATCH_COLUMN).isNull(), "bad_date")
        .when(col("size_bytes").isNull(), "missing")
        .when(col("size_bytes") == 0, "empty")
        .otherwise("ok")
    )
    audited_df = expected_df.join(per_day(file_sizes_df), "source_file", "left")
    return audited_df.select(
        "request_id", BATCH_COLUMN, "source_file", status.alias("status")
    )


def with_file_status(dates_df: DataFrame, files: DataFrame) -> DataFrame:
    """Add each date's file ``status``: ``missing``, ``empty``, ``bad_schema`` or ``usable``."""
    statuses_df = bronze.classify_daily_files(files).select(BATCH_COLUMN, "status")
    return dates_df.join(per_day(statuses_df), BATCH_COLUMN, "left").fillna(
        {"status": "missing"}
    )


def check_file_names(files: DataFrame) -> DataFrame:
    """Check each file name against the daily naming pattern and extract its date if it is a valid calendar date."""
    file_name = col("file_name")
    return files.select(
        file_name,
        naming.has_daily_name(file_name).alias("is_valid"),
        naming.file_date(file_name).alias("file_date"),
    )


def check_headers(files: DataFrame) -> DataFrame:
    """List the required columns missing from each delivered file."""
    is_complete = (size("missing_columns") == 0).alias("is_complete")
    return bronze.select_delivered_files(files).select(
        BATCH_COLUMN, "source_file", "missing_columns", is_complete
    )


def detect_schema_drift(files: DataFrame) -> DataFrame:
    """Detect added, removed or reordered columns in each delivered file compared with the previous file."""
    # There is only one row per day, so an unpartitioned window is safe.
    date_window = Window.orderBy(BATCH_COLUMN)
    current_columns = col("names")
    previous_columns = col("before")
    headers_df = (
        bronze.select_delivered_files(files)
        .withColumn("names", array_remove(array_distinct("header"), ""))
        .withColumn("previous_date", lag(BATCH_COLUMN).over(date_window))
        .withColumn(
            "before", coalesce(lag(current_columns).over(date_window), current_columns)
        )
    )
    return headers_df.select(
        BATCH_COLUMN,
        "previous_date",
        sort_array(array_except(current_columns, previous_columns)).alias("added"),
        sort_array(array_except(previous_columns, current_columns)).alias("removed"),
        (
            _ordered_intersection(current_columns, previous_columns)
            != _ordered_intersection(previous_columns, current_columns)
        ).alias("reordered"),
    )


def count_malformed_lines(landing: Landing) -> DataFrame:
    """Count blank, short, long and repeated header lines per delivered file, and locate the first malformed line."""
    files_df = bronze.select_delivered_files(landing.files).select(
        BATCH_COLUMN, col("source_file").alias("file_name"), "header"
    )
    line, fields = col("line"), col("fields")
    parsed_fields = when(
        ~csv_lines.is_blank(line),
        csv_lines.split_fields(csv_lines.strip_byte_order_mark(line)),
    )
    field_count_diff = array_size(fields) - array_size("header")
    count_exprs = {
        "line_count": count("*"),
        "blank_lines": count_if(fields.isNull()),
        "short_lines": count_if(field_count_diff < 0),
        "long_lines": count_if(field_count_diff > 0),
        "header_lines": count_if(fields == col("header")),
    }
    report_df = (
        landing.lines.join(per_day(files_df), "file_name")
        .withColumn("fields", parsed_fields)
        .groupBy(BATCH_COLUMN)
        .agg(
            *(expr.alias(name) for name, expr in count_exprs.items()),
            F.min(when(field_count_diff != 0, col("source_order"))).alias(
                "first_malformed"
            ),
        )
    )
    return (
        files_df.select(BATCH_COLUMN)
        .join(report_df, BATCH_COLUMN, "left")
        .fillna(0, list(count_exprs))
    )


def _ordered_intersection(names: Column, other_names: Column) -> Column:
    return F.filter(names, lambda name: array_contains(other_names, name))
