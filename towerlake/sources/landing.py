"""The landing zone, exposed as two DataFrames: file metadata and file lines."""

from collections.abc import Iterable
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from towerlake.errors import UnreadableFileError
from towerlake.functions.naming import daily_file_name_of, is_daily_file_name
from towerlake.sources.csv_records import read_header, read_records
from towerlake.sources.folders import Folder
from towerlake.sources.scratch import create_small_df

FILES_SCHEMA = (
    "file_name string, size_bytes bigint, modified_at timestamp, header_line string"
)


@dataclass(frozen=True)
class Landing:
    """The source files in the landing zone and their records.

    Attributes:
        files: One row per file, matching `FILES_SCHEMA`. An optional ``unreadable`` column holds read errors.
        lines: The records after each header, matching `csv_records.LINES_SCHEMA`. ``source_order`` gives their order.
        by_file: Whether each partition is known to contain lines from only a few files.
    """

    files: DataFrame
    lines: DataFrame
    by_file: bool = False

    @classmethod
    def from_folder(
        cls, spark: SparkSession, path: str, dates: Iterable[date] | None = None
    ) -> "Landing":
        """Read a folder of CSV files. ``source_order`` numbers records and blank lines from 1 after each file's header.

        Args:
            dates: Read only the files for these dates instead of listing the whole folder.
        """
        folder = Folder(spark, path)
        return cls.from_files(
            folder, folder.names() if dates is None else map(daily_file_name_of, dates)
        )

    @classmethod
    def from_files(cls, folder: Folder, names: Iterable[str]) -> "Landing":
        """Load the named files, skipping missing ones. Only files matching the daily naming pattern are read."""
        files = [
            entry
            for entry in map(folder.entry, sorted(set(names)))
            if entry and not entry.is_folder
        ]
        headers, unreadable = {}, {}
        for name in (file.name for file in files if is_daily_file_name(file.name)):
            try:
                if header := read_header(folder, name):
                    headers[name] = header
            except UnreadableFileError as error:
                unreadable[name] = str(error)
        read_result = read_records(folder, headers)
        unreadable |= read_result.unreadable
        header_lines = {name: header.text for name, header in headers.items()}
        file_rows = [
            (
                file.name,
                file.size_bytes,
                file.modified_at,
                header_lines.get(file.name),
                unreadable.get(file.name),
            )
            for file in files
        ]
        files_df = create_small_df(
            folder.spark, file_rows, f"{FILES_SCHEMA}, unreadable string"
        )
        return cls(files_df, read_result.lines, by_file=not read_result.were_joined)
