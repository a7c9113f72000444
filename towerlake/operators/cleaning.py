"""Bronze-to-silver cleaning: parse column types, drop invalid rows, then deduplicate, keeping the first reading.

The order matters: it ensures that an invalid row never displaces a valid one, and that ``101`` and ``101.0`` are
treated as the same tower.

Column expressions are cached because a load reuses the same few many times, and building one takes hundreds of JVM
calls.
"""

from functools import cache, reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    inline,
    lit,
    min_by,
    monotonically_increasing_id,
    octet_length,
    struct,
    when,
)

from towerlake.functions import utc, values
from towerlake.schemas import BATCH_KEY, NUMERIC_COLUMNS, REQUIRED_COLUMNS
from towerlake.settings import DEFAULT_SETTINGS, Settings
from towerlake.sources.scratch import materialize_and_count

# Reasons for rejecting a row from silver, in order of precedence.
REJECT_REASONS = ("null_value", "negative_volume", "signal_out_of_range", "duplicate")

# Broadcast size limit for the region dictionary. Above it, dictionary encoding is skipped; the result is the same.
DICTIONARY_BYTES = 64 << 20
_ENTRY_BYTES = 64

_DERIVED_COLUMNS = ("event_time", "date", "hour")
_COLUMN_PARSERS = {
    "tower_id": values.to_whole,
    "region": values.to_region,
    "timestamp": values.to_whole,
    "signal_strength": values.to_double,
    "data_volume_mb": values.to_double,
}


def typed(bronze: DataFrame, keep_raw: bool = False) -> DataFrame:
    """Parse the required columns present in the DataFrame, and derive ``event_time``, ``date`` and ``hour``.

    Unparseable values become null and no rows are dropped. Every numeric column present is parsed, so select first if
    only some are needed.

    Args:
        keep_raw: Keep the original strings in a struct named ``raw``.
    """
    present_columns = [name for name in REQUIRED_COLUMNS if name in bronze.columns]
    numeric_columns = [name for name in present_columns if name in NUMERIC_COLUMNS]
    rows = bronze.withColumn("raw", struct(*present_columns)) if keep_raw else bronze
    if numeric_columns:
        # A generator blocks predicate pushdown. With a plain projection, each pushed filter would re-parse the strings.
        parsed_numbers = inline(array(struct(*map(_read, numeric_columns))))
        rows = rows.select(
            *(name for name in rows.columns if name not in numeric_columns),
            parsed_numbers
        ).select(rows.columns)
    if "region" in present_columns:
        rows = rows.withColumn("region", _read("region"))
    return with_event_time(rows) if "timestamp" in present_columns else rows


def with_event_time(rows: DataFrame) -> DataFrame:
    """Derive ``event_time`` and its UTC ``date`` and ``hour`` from ``timestamp``; all null if it is out of range."""
    return with_event_date(rows.withColumn("event_time", _event_time()))


def with_event_date(rows: DataFrame) -> DataFrame:
    """Add the UTC ``date`` and ``hour`` of ``event_time``."""
    return rows.withColumns(_event_date_and_hour())


@cache
def is_complete() -> Column:
    """True if all four numeric columns of a typed row are non-null. Region and event time are not checked."""
    return reduce(and_, (col(name).isNotNull() for name in NUMERIC_COLUMNS))


@cache
def has_valid_volume() -> Column:
    """True if the volume is non-negative; never null."""
    return coalesce(col("data_volume_mb") >= 0, lit(False))


@cache
def has_valid_signal(settings: Settings = DEFAULT_SETTINGS) -> Column:
    """True if the signal is within the configured bounds (inclusive); never null."""
    return coalesce(
        col("signal_strength").between(settings.min_signal, settings.max_signal),
        lit(False),
    )


def is_valid(settings: Settings = DEFAULT_SETTINGS) -> Column:
    """True if a typed row passes all silver validation rules; never null."""
    return is_complete() & has_valid_volume() & has_valid_signal(settings)


def invalid_reason(settings: Settings = DEFAULT_SETTINGS) -> Column:
    """Return the first validation rule that a typed row fails, or null if it is valid."""
    return (
        when(~is_complete(), "null_value")
        .when(~has_valid_volume(), "negative_volume")
        .when(~has_valid_signal(settings), "signal_out_of_range")
    )


def valid_rows(bronze: DataFrame, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Return the typed rows that pass validation, including duplicates."""
    return typed(bronze).filter(is_valid(settings))


def deduplicate_readings(rows: DataFrame) -> DataFrame:
    """Deduplicate typed rows by batch, tower and timestamp, keeping the first in source file order.

    Using an aggregation collapses duplicates map-side before the shuffle and lets Spark prune unused columns.
    """
    value_columns = [
        name
        for name in rows.columns
        if name not in {*BATCH_KEY, *_DERIVED_COLUMNS, "source_order"}
    ]
    deduplicated = rows.groupBy(*BATCH_KEY).agg(
        F.min("source_order").alias("source_order"),
        *(min_by(name, "source_order").alias(name) for name in value_columns)
    )
    return with_event_time(deduplicated).select(rows.columns)


def silver_rows(bronze: DataFrame, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Return each batch's valid, deduplicated rows, retaining outliers, unknown regions and null event times.

    Spark falls back to sort-based aggregation when aggregating strings. To avoid this, the region is dictionary-encoded
    before `deduplicate_readings`, using a dictionary built from an initial scan of that column. No sort is then needed
    unless another string column is read from the result, and each distinct raw region is normalized only once.
    """
    if "region" not in bronze.columns:
        return deduplicate_readings(valid_rows(bronze, settings))
    raw_region = coalesce("region", lit("")).alias("region")
    region_codes = (
        bronze.select(raw_region)
        .distinct()
        .withColumn("_code", monotonically_increasing_id())
    )
    region_dictionary, size_bytes = materialize_and_count(
        region_codes, octet_length("region") + _ENTRY_BYTES
    )
    if size_bytes > DICTIONARY_BYTES:
        return deduplicate_readings(valid_rows(bronze, settings))
    encoded = (
        bronze.withColumn("region", raw_region)
        .join(broadcast(region_dictionary), "region")
        .drop("region")
    )
    normalized_regions = broadcast(region_dictionary.select("_code", _read("region")))
    deduplicated = deduplicate_readings(valid_rows(encoded, settings)).join(
        normalized_regions, "_code"
    )
    return deduplicated.select(*dict.fromkeys([*bronze.columns, *_DERIVED_COLUMNS]))


def mark_unrepaired(rows: DataFrame) -> DataFrame:
    """Set ``repaired_columns`` to null to mark typed rows as loaded into silver without repairs."""
    return rows.withColumn("repaired_columns", lit(None).cast("array<string>"))


@cache
def _read(name: str) -> Column:
    return _COLUMN_PARSERS[name](col(name)).alias(name)


@cache
def _event_time() -> Column:
    return utc.to_event_time(col("timestamp"))


@cache
def _event_date_and_hour() -> dict[str, Column]:
    epoch_hour = utc.epoch_hour(col("event_time"))
    return {
        "date": utc.epoch_hour_to_date(epoch_hour),
        "hour": utc.hour_of_day(epoch_hour),
    }
