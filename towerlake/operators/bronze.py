"""Bronze ingestion: parse source files into raw rows with lineage columns."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_append,
    array_except,
    array_position,
    coalesce,
    col,
    create_map,
    explode,
    lit,
    map_concat,
    map_from_arrays,
    map_keys,
    size,
    struct,
    transform,
    transform_values,
    when,
)

from towerlake.functions import csv_lines, naming, utc, values
from towerlake.operators.joins import per_day
from towerlake.schemas import BATCH_COLUMN, REQUIRED_COLUMNS

_LINEAGE_COLUMNS = ("source_order", "source_file", "ingestion_timestamp", BATCH_COLUMN)


def classify_daily_files(files: DataFrame) -> DataFrame:
    """Return the files that match the naming convention (at most one per day) with their parsed header and status.

    ``status`` is ``empty`` (zero bytes), ``unreadable`` (reason in the ``unreadable`` column), ``bad_schema`` (missing
    a required column) or ``usable``.
    """
    file_metadata = files.select(
        naming.file_date(col("file_name")).alias(BATCH_COLUMN),
        col("file_name").alias("source_file"),
        "size_bytes",
        (col("unreadable") if "unreadable" in files.columns else lit(None))
        .cast("string")
        .alias("unreadable"),
        csv_lines.header_names(col("header_line")).alias("header"),
    )
    status = (
        when(col("size_bytes") == 0, "empty")
        .when(col("unreadable").isNotNull(), "unreadable")
        .when(size("missing_columns") > 0, "bad_schema")
        .otherwise("usable")
    )
    return (
        file_metadata.filter(col(BATCH_COLUMN).isNotNull())
        .withColumn(
            "missing_columns", array_except(_required_columns_array(), "header")
        )
        .withColumn("status", status)
    )


def select_delivered_files(files: DataFrame) -> DataFrame:
    """Return the non-empty, readable files from `classify_daily_files`, regardless of their header."""
    return classify_daily_files(files).filter(
        ~col("status").isin("empty", "unreadable")
    )


def parse_bronze_rows(
    lines: DataFrame, files: DataFrame, now: datetime | None = None
) -> DataFrame:
    """Parse each line using its file's header, in a single scan with no shuffle. Also supports streaming input.

    Values remain strings, invalid and duplicate rows are retained, and lines with the wrong field count are flagged
    ``malformed``. Only blank lines and lines from files not in ``files`` are dropped.

    Args:
        lines: Raw lines in the format of `Landing.lines`.
        files: The files to read, as rows from `classify_daily_files`.
    """
    fields = col("fields")
    rows = (
        lines.withColumnRenamed("file_name", "source_file")
        .filter(~csv_lines.is_blank(col("line")))
        .join(per_day(_get_column_positions(files)), "source_file")
        .withColumn("fields", csv_lines.split_fields(col("line")))
    )
    return rows.select(
        *(
            csv_lines.field_at(fields, col("required_at")[name]).alias(name)
            for name in REQUIRED_COLUMNS
        ),
        transform_values(
            "extra_at", lambda _, index: csv_lines.field_at(fields, index)
        ).alias("extra_columns"),
        (size(fields) != col("width")).alias("malformed"),
        "source_order",
        "source_file",
        utc.write_timestamp(now).alias("ingestion_timestamp"),
        BATCH_COLUMN,
    )


def missing_columns(rows: DataFrame) -> list[str]:
    """Return the required columns missing from the DataFrame, matching names exactly."""
    return [name for name in REQUIRED_COLUMNS if name not in rows.columns]


def to_bronze_schema(rows: DataFrame) -> DataFrame:
    """Conform raw rows that already have lineage columns to the bronze schema.

    Missing required columns are filled with null, and unknown columns are moved into ``extra_columns``.
    """

    def column_or_null(name: str, data_type: str) -> Column:
        return (
            rows[_quote_identifier(name)] if name in rows.columns else lit(None)
        ).cast(data_type)

    unknown_key_values = [
        expr
        for name in _unknown_columns(rows)
        for expr in (lit(name), column_or_null(name, "string"))
    ]
    extra_columns = column_or_null("extra_columns", "map<string, string>")
    if unknown_key_values:
        extra_columns = map_concat(
            coalesce(extra_columns, create_map()), create_map(*unknown_key_values)
        )
    return rows.select(
        *(column_or_null(name, "string").alias(name) for name in REQUIRED_COLUMNS),
        extra_columns.alias("extra_columns"),
        column_or_null("malformed", "boolean").alias("malformed"),
        *_LINEAGE_COLUMNS,
    )


def get_extra_column_names(raw_rows: DataFrame) -> set[str]:
    """Return the column names that `to_bronze_schema` would store in ``extra_columns``."""
    return get_extra_column_keys(raw_rows).union(_unknown_columns(raw_rows))


def get_extra_column_keys(rows: DataFrame) -> set[str]:
    """Collect the keys of ``extra_columns``, if present. They come from headers, so they do not grow with row count."""
    if "extra_columns" not in rows.columns:
        return set()
    return {
        name
        for (name,) in rows.select(explode(map_keys("extra_columns")))
        .distinct()
        .collect()
    }


def explode_extra_columns(rows: DataFrame, *keys: str) -> DataFrame:
    """Explode ``extra_columns`` into rows of ``keys``, ``column_name`` and ``value``, dropping missing values."""
    entries = rows.select(*keys, explode("extra_columns").alias("column_name", "value"))
    return entries.filter(~values.is_missing(col("value")))


def _unknown_columns(rows: DataFrame) -> list[str]:
    return [
        name
        for name in rows.columns
        if name
        not in {*REQUIRED_COLUMNS, *_LINEAGE_COLUMNS, "extra_columns", "malformed"}
    ]


def _get_column_positions(files: DataFrame) -> DataFrame:
    """Return each column's index in each file's header: the first occurrence if duplicated, or -1 if missing."""

    def index_of(name: Column) -> Column:
        return (array_position("header", name) - 1).cast("int")

    extra_names = array_except("header", array_append(_required_columns_array(), ""))
    return files.select(
        "source_file",
        BATCH_COLUMN,
        size("header").alias("width"),
        struct(*(index_of(lit(name)).alias(name) for name in REQUIRED_COLUMNS)).alias(
            "required_at"
        ),
        when(
            size(extra_names) > 0,
            map_from_arrays(extra_names, transform(extra_names, index_of)),
        ).alias("extra_at"),
    )


def _required_columns_array() -> Column:
    return lit(list(REQUIRED_COLUMNS))


def _quote_identifier(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"
