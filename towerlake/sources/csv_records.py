"""Read numbered records from CSV files of any size, with support for line breaks in quoted fields.

Spark's built-in reader either reads such a file in one task or breaks up its multiline records. This module reads lines
in parallel, and an initial scan counts each split's lines, validates their encoding and checks whether any ends inside
quotes. A file with no such lines has one record per line and is read without a shuffle. For other files, each split
computes its final quote state for both possible start states (inside or outside quotes). Chaining these results
resolves each split's actual start state, and the lines are then reassembled into records.

A file is *unreadable* if it contains invalid UTF-8 or ends inside a quoted field. Header or record length never makes
a file unreadable.
"""

import re
from collections.abc import Iterable, Iterator, Mapping
from functools import cache, reduce
from itertools import groupby
from operator import attrgetter
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Row, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    bool_or,
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    is_valid_utf8,
    last,
    lit,
    max_by,
    monotonically_increasing_id,
    sort_array,
    spark_partition_id,
    struct,
    when,
)

from towerlake import tasks
from towerlake.errors import UnreadableFileError
from towerlake.functions import csv_lines
from towerlake.operators.joins import BROADCAST_ROWS
from towerlake.session import create_isolated_session
from towerlake.sources.folders import Folder
from towerlake.sources.scratch import create_small_df

LINES_SCHEMA = "source_order bigint, file_name string, line string"
# Initial read size when searching for a header. Each further attempt reads four times as much.
FIRST_LOOK_BYTES = 64 << 10
# Before reading more than this, check on the cluster that the header terminates, since a quote may never be closed.
TRUSTED_HEADER_BYTES = 1 << 20

_SPLIT_KEY = ["file_name", "split"]
_FIELD_PATTERN = rf'(?:{csv_lines.QUOTED_FIELD_PATTERN}|(?!"))[^,\r\n]*+'
_HEADER_PATTERN = re.compile(
    rf"(?P<blank>(?:[ \t{csv_lines.BYTE_ORDER_MARK}]*+[\r\n])*+){csv_lines.BYTE_ORDER_MARK}?+"
    rf"(?P<text>{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+)(?P<end>\r*\n|\r+|\Z)"
)


class CsvHeader(NamedTuple):
    """A file's first non-blank record, the number of records to skip (header included) and the line separator."""

    text: str
    skips: int
    line_end: str


class CsvReadResult(NamedTuple):
    """The records read (``source_order``, ``file_name``, ``line``) and the error for each ``unreadable`` file."""

    lines: DataFrame
    unreadable: dict[str, str]
    were_joined: bool


def read_header(folder: Folder, name: str) -> CsvHeader | None:
    """Read a file's complete header, or return None if the file contains only blank lines.

    Raises:
        UnreadableFileError: The file cannot be opened or is found to end inside a quoted field.
    """
    has_unclosed_quote = cache(
        lambda: bool(
            _resolve_split_start_states(_scan(folder.spark, folder, [name], None))[1]
        )
    )
    read_size = FIRST_LOOK_BYTES
    while True:
        data = folder.head(name, read_size)
        text = data.decode(errors="replace")
        reached_eof = len(data) < read_size
        match = _HEADER_PATTERN.match(text)
        if match and (reached_eof or match.end() < len(text)):
            line_end = match["end"][-1:] or match["blank"][-1:] or "\n"
            is_blank = not match["text"].strip(f" \t{csv_lines.BYTE_ORDER_MARK}")
            return (
                None
                if is_blank
                else CsvHeader(
                    match["text"], match["blank"].count(line_end) + 1, line_end
                )
            )
        if reached_eof or (read_size >= TRUSTED_HEADER_BYTES and has_unclosed_quote()):
            raise UnreadableFileError("ends inside a quoted field")
        read_size *= 4


def read_records(folder: Folder, headers: Mapping[str, CsvHeader]) -> CsvReadResult:
    """Read the records after the header in each readable file."""
    spark = folder.spark
    # Pin the partition count even if the cluster scales up: the initial scan's counts require identical splits.
    partition_conf = {
        "spark.sql.files.minPartitionNum": str(spark.sparkContext.defaultParallelism)
    }
    scan_session = create_isolated_session(
        spark, partition_conf | tasks.get_small_split_conf(spark)
    )
    record_dfs, unreadable, has_multiline_records = (
        [create_small_df(spark, [], LINES_SCHEMA)],
        {},
        False,
    )
    for line_end in {header.line_end for header in headers.values()}:
        names = [
            name for name, header in headers.items() if header.line_end == line_end
        ]
        lines_df = _scan(scan_session, folder, names, line_end)
        splits = _collect_split_stats(lines_df)
        unreadable |= _find_undecodable_files(splits)
        splits = [split for split in splits if split.file_name not in unreadable]
        multiline_files = {split.file_name for split in splits if split.has_open_quote}
        if single_line_splits := [
            split for split in splits if split.file_name not in multiline_files
        ]:
            record_dfs.append(
                _read_single_line_records(folder, lines_df, single_line_splits, headers)
            )
        if multiline_files:
            multiline_df = _scan(
                scan_session, folder, sorted(multiline_files), line_end
            )
            start_states, unclosed_quote_errors = _resolve_split_start_states(
                multiline_df
            )
            unreadable |= unclosed_quote_errors
            if start_states:
                record_dfs.append(
                    _read_multiline_records(
                        folder, multiline_df, start_states, headers, line_end
                    )
                )
                has_multiline_records = True
    return CsvReadResult(
        reduce(DataFrame.unionByName, record_dfs).filter("source_order > 0"),
        unreadable,
        has_multiline_records,
    )


def _scan(
    spark: SparkSession, folder: Folder, names: Iterable[str], line_end: str | None
) -> DataFrame:
    """Read lines with consecutive ``row`` IDs per split. If ``line_end`` is None, accept any line separator."""
    return spark.read.text([*map(folder.path_of, names)], lineSep=line_end).select(
        "_metadata.file_name",
        col("_metadata.file_block_start").alias("split"),
        monotonically_increasing_id().alias("row"),
        col("value").alias("line"),
    )


def _collect_split_stats(lines_df: DataFrame) -> list[Row]:
    """Run the initial scan and collect per-split statistics, sorted by file and split offset."""
    stats_df = lines_df.groupBy(*_SPLIT_KEY).agg(
        F.min("row").alias("first_row"),
        count("*").alias("lines"),
        bool_or(csv_lines.ends_in_quotes(col("line"))).alias("has_open_quote"),
        F.min(when(~is_valid_utf8("line"), col("row"))).alias("undecodable_row"),
    )
    return sorted(stats_df.collect())


def _group_by_file(splits: list[Row]) -> Iterator[tuple[str, Iterator[Row]]]:
    return groupby(splits, key=attrgetter("file_name"))


def _compute_line_offsets(splits: list[Row]) -> Iterator[tuple[Row, int]]:
    """Yield each split with the offset that converts its ``row`` IDs to line numbers within the file."""
    for _, file_splits in _group_by_file(splits):
        preceding_lines = 0
        for split in file_splits:
            yield split, preceding_lines + 1 - split.first_row
            preceding_lines += split.lines


def _find_undecodable_files(splits: list[Row]) -> dict[str, str]:
    errors = {}
    for split, offset in _compute_line_offsets(splits):
        if split.undecodable_row is not None:
            errors.setdefault(
                split.file_name,
                f"line {split.undecodable_row + offset} is not valid UTF-8",
            )
    return errors


def _read_single_line_records(
    folder: Folder,
    lines_df: DataFrame,
    splits: list[Row],
    headers: Mapping[str, CsvHeader],
) -> DataFrame:
    offsets = [
        (stats.file_name, stats.split, offset - headers[stats.file_name].skips)
        for stats, offset in _compute_line_offsets(splits)
    ]
    joined_df = _build_splits_df(folder, offsets, "shift bigint").join(
        lines_df, _SPLIT_KEY
    )
    return joined_df.select(
        (col("row") + col("shift")).alias("source_order"), "file_name", "line"
    )


def _resolve_split_start_states(
    lines_df: DataFrame,
) -> tuple[list[tuple], dict[str, str]]:
    """Return each split's initial quote state and preceding record count, and errors for files ending inside quotes."""
    transition_exprs = [
        struct(
            max_by(_is_inside_quotes(lit(starts_in_quotes)), "row"),
            count_if(~_is_inside_quotes(lit(starts_in_quotes))),
        )
        for starts_in_quotes in (False, True)
    ]
    start_states, unclosed_quote_errors = [], {}
    for name, file_splits in _group_by_file(
        sorted(
            _with_quote_states(lines_df)
            .groupBy(*_SPLIT_KEY)
            .agg(*transition_exprs)
            .collect()
        )
    ):
        in_quotes, preceding_records = False, 0
        for _, split, *transitions in file_splits:
            start_states.append((name, split, in_quotes, preceding_records))
            in_quotes, completed_records = transitions[in_quotes]
            preceding_records += completed_records
        if in_quotes:
            unclosed_quote_errors[name] = (
                f"ends inside a quoted field of record {preceding_records + 1}"
            )
    return [
        state for state in start_states if state[0] not in unclosed_quote_errors
    ], unclosed_quote_errors


def _read_multiline_records(
    folder: Folder,
    lines_df: DataFrame,
    start_states: list[tuple],
    headers: Mapping[str, CsvHeader],
    line_end: str,
) -> DataFrame:
    start_states = [
        (name, split, in_quotes, preceding_records - headers[name].skips)
        for name, split, in_quotes, preceding_records in start_states
    ]
    joined_df = _build_splits_df(
        folder, start_states, "begins_open boolean, before bigint"
    ).join(_with_quote_states(lines_df), _SPLIT_KEY)
    in_quotes = _is_inside_quotes(col("begins_open"))
    record_number = (
        col("before")
        + count_if(~in_quotes).over(_cumulative_window())
        + in_quotes.cast("int")
    )
    sorted_lines = sort_array(collect_list(struct("split", "row", "line")))
    record_key = ("source_order", "file_name")
    grouped_lines = (
        joined_df.withColumn("source_order", record_number)
        .repartition(_get_num_partitions(lines_df), *record_key)
        .groupBy(*record_key)
    )
    return grouped_lines.agg(array_join(sorted_lines["line"], line_end).alias("line"))


def _with_quote_states(lines_df: DataFrame) -> DataFrame:
    """Add columns tracking the quote state, which each line preserves, toggles (``flips``) or overwrites (``set``).

    The state after a line is the last state set (or the split's initial state) with all later toggles applied.
    """
    from_closed = col("from_closed")
    from_open = col("from_open")
    line = col("line")
    flip_parity = count_if(from_closed & ~from_open).over(_cumulative_window()) % 2 == 1
    transitions = {
        "from_closed": csv_lines.ends_in_quotes(line),
        "from_open": csv_lines.ends_in_quotes(line, True),
    }
    # Map scan partitions one-to-one to shuffle partitions; hash partitioning by split would cause skew.
    repartitioned_df = lines_df.withColumn(
        "task", spark_partition_id()
    ).repartitionById(_get_num_partitions(lines_df), "task")
    transitions_df = repartitioned_df.withColumns(transitions).withColumn(
        "flips", flip_parity
    )
    last_set_state = last(
        when(from_closed == from_open, from_closed != col("flips")), ignorenulls=True
    )
    return transitions_df.withColumn("set", last_set_state.over(_cumulative_window()))


def _get_num_partitions(df: DataFrame) -> int:
    return max(1, df.rdd.getNumPartitions())


def _cumulative_window() -> WindowSpec:
    window = Window.partitionBy("task", *_SPLIT_KEY).orderBy("row")
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def _is_inside_quotes(starts_in_quotes: Column) -> Column:
    return coalesce("set", starts_in_quotes) != col("flips")


def _build_splits_df(folder: Folder, rows: list[tuple], columns: str) -> DataFrame:
    """Build a DataFrame with one row per split (scan task). Use it on the left of a join to keep the caller's session."""
    splits_df = create_small_df(
        folder.spark, rows, f"file_name string, split bigint, {columns}"
    )
    return broadcast(splits_df) if len(rows) <= BROADCAST_ROWS else splits_df
