"""Builders for small test inputs. All readings are synthetic."""

from collections.abc import Iterable
from datetime import UTC, date, datetime, timedelta
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from towerlake import schemas
from towerlake.functions.naming import daily_file_name_of
from towerlake.functions.utc import MAX_EPOCH_SECONDS
from towerlake.operators.history import History
from towerlake.sources.scratch import create_small_df

HEADER = "tower_id,region,timestamp,signal_strength,data_volume_mb"

# The base date is a Monday; the base epoch is midnight UTC on that date.
BASE_DATE = date(2025, 11, 3)
BASE_EPOCH_SECONDS = 1_762_128_000
NOW = datetime(2025, 12, 1, 2, tzinfo=UTC)


def day(offset: int) -> date:
    return BASE_DATE + timedelta(offset)


def at(days: int = 0, hours: int = 0, seconds: int = 0) -> int:
    """Return the epoch seconds at the given offset from `BASE_EPOCH_SECONDS`."""
    return BASE_EPOCH_SECONDS + days * 86_400 + hours * 3_600 + seconds


def utc_time(epoch: int) -> datetime:
    """Convert epoch seconds to a naive UTC datetime, matching the output of `compare.collect_sorted_rows`."""
    return datetime(1970, 1, 1) + timedelta(seconds=epoch)


def make_bronze_df(
    spark: SparkSession, rows: Iterable[tuple], first_order: int = 1
) -> DataFrame:
    """Build a bronze DataFrame from ``(batch, tower, region, timestamp, signal, volume)``, numbered in input order."""
    records = [
        (
            *(None if value is None else str(value) for value in values),
            order,
            daily_file_name_of(batch),
            NOW,
            batch,
        )
        for order, (batch, *values) in enumerate(rows, first_order)
    ]
    return create_small_df(spark, records, schemas.RAW_READINGS_SCHEMA)


def make_silver_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Build a silver DataFrame from ``(batch, tower, region, timestamp, signal, volume)``."""

    def to_event_time(epoch: int) -> datetime | None:
        return (
            utc_time(epoch).replace(tzinfo=UTC)
            if abs(epoch) <= MAX_EPOCH_SECONDS
            else None
        )

    records = [
        (
            tower,
            region,
            epoch,
            float(signal),
            float(volume),
            to_event_time(epoch),
            batch,
        )
        for batch, tower, region, epoch, signal, volume in rows
    ]
    return create_small_df(spark, records, schemas.CLEAN_READINGS_SCHEMA)


def make_history(spark: SparkSession, readings: Iterable[tuple]) -> History:
    """Build a history from ``(tower, region, timestamp, signal, volume)``, using each event date as the batch date."""
    return History.settle(
        make_silver_df(
            spark, [(utc_time(reading[2]).date(), *reading) for reading in readings]
        )
    )


def write_daily_file(
    output_dir: Path, batch_date: date, *lines: str, header: str = HEADER
) -> Path:
    """Write the CSV file for ``batch_date`` to ``output_dir`` and return its path."""
    output_dir.mkdir(exist_ok=True)
    path = output_dir / daily_file_name_of(batch_date)
    path.write_bytes("\n".join([header, *lines, ""]).encode())
    return path
