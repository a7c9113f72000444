"""Helpers for run dates and daily file names."""

import re
from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    lit,
    regexp_extract,
    regexp_replace,
    replace,
    when,
)

# Daily input files are named network_metrics_YYYYMMDD.csv.
FILE_PREFIX = "network_metrics_"
FILE_SUFFIX = ".csv"

_DAILY_NAME_PATTERN = rf"{FILE_PREFIX}([0-9]{{8}}){re.escape(FILE_SUFFIX)}"
_DAILY_FILE_PATTERN = rf"\A{_DAILY_NAME_PATTERN}\z"
_DASHED_DATE_PATTERN = r"([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})"
_COMPACT_DATE_PATTERN = r"([0-9]{4})([0-9]{2})([0-9]{2})"


def to_run_date(text: Column) -> Column:
    """Parse a ``YYYY-M-D`` or ``YYYYMMDD`` string as a date, returning null if it is invalid."""
    normalized = regexp_replace(text, rf"\A{_COMPACT_DATE_PATTERN}\z", "$1-$2-$3")
    return when(
        normalized.rlike(rf"\A(?!0000){_DASHED_DATE_PATTERN}\z"),
        normalized.try_cast("date"),
    )


def parse_run_date(value: date | str) -> date:
    """Convert a date, datetime or string in a `to_run_date` format to a date. Raise ``ValueError`` if invalid."""
    if isinstance(value, date):
        return value.date() if isinstance(value, datetime) else value
    match = re.fullmatch(_DASHED_DATE_PATTERN, value) or re.fullmatch(
        _COMPACT_DATE_PATTERN, value
    )
    if not match:
        raise ValueError(f"run date {value!r} is neither YYYY-MM-DD nor YYYYMMDD")
    return date(*map(int, match.groups()))


def daily_file_name(day: Column) -> Column:
    """Return the expected file name for a date column."""
    return concat(
        lit(FILE_PREFIX), replace(day.cast("string"), lit("-")), lit(FILE_SUFFIX)
    )


def daily_file_name_of(day: date) -> str:
    """Return the expected file name for a date. Python equivalent of `daily_file_name`."""
    return f"{FILE_PREFIX}{day.isoformat().replace('-', '')}{FILE_SUFFIX}"


def has_daily_name(file_name: Column) -> Column:
    """Return true if the full name matches the daily file pattern, even if its digits are not a valid date."""
    return file_name.rlike(_DAILY_FILE_PATTERN)


def is_daily_file_name(file_name: str) -> bool:
    """Return true if the name matches the daily file pattern. Python equivalent of `has_daily_name`."""
    return re.fullmatch(_DAILY_NAME_PATTERN, file_name) is not None


def file_date(file_name: Column) -> Column:
    """Extract the date from a daily file name, returning null for any other file."""
    return to_run_date(regexp_extract(file_name, _DAILY_FILE_PATTERN, 1))
