"""Parquet tables with atomic partition overwrites.

Every change has two phases. Rows are first *staged*: written once to a location that readers cannot see. The same
files are then *published* by committing a new manifest (see `versions`).
"""

from collections.abc import Callable, Collection, Iterable, Mapping
from contextlib import ExitStack
from dataclasses import replace
from datetime import date
from functools import cached_property
from typing import NamedTuple

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.types import DateType, StructType

from towerlake import tasks
from towerlake.errors import ConflictError, MissingBatchError
from towerlake.functions.constants import count_by_value, is_one_of
from towerlake.schemas import BATCH_COLUMN
from towerlake.sources.folders import Folder, ManagedFolder
from towerlake.sources.scratch import observed, create_small_df
from towerlake.sources.versions import PartitionSegment, TableVersion, VersionStore

PartitionValue = date | int

# Maximum number of partitions whose rows are counted during a write, since each adds a per-row comparison.
# Larger writes are counted on demand from the Parquet footers.
OBSERVED_PARTITIONS = 100


class StagedWrite(NamedTuple):
    """An unpublished write in ``folder``. ``rows`` maps each written partition to its row count, or None if unknown."""

    folder: ManagedFolder
    rows: Mapping[PartitionValue, int | None]


class PartitionedTable:
    """A Parquet table partitioned by date or bucket number. Supports concurrent readers and a single writer.

    A partition can exist with no rows, which distinguishes "loaded but empty" from "never loaded".
    """

    def __init__(
        self, folder: Folder, ddl: str, partition_by: str = BATCH_COLUMN
    ) -> None:
        self.folder = folder
        self.spark = folder.spark
        self.partition_by = partition_by
        self.versions = VersionStore(folder)
        self._ddl = ddl

    @cached_property
    def schema(self) -> StructType:
        """The declared schema, including the partition column."""
        return StructType.fromDDL(self._ddl)

    @property
    def location(self) -> str:
        """The table's root directory. External readers should use `paths`."""
        return self.folder.path

    def partitions(self) -> list[PartitionValue]:
        """Return the existing partition values in sorted order."""
        return self._select(self.versions.current(), None)

    def holds(self, partition: PartitionValue) -> bool:
        """Return whether a partition exists, even if it is empty."""
        return self._name_of(partition) in self.versions.current().parts

    def read(self, partitions: Iterable[PartitionValue] | None = None) -> DataFrame:
        """Read a snapshot of the table or the given partitions. Later commits do not affect the result.

        Raises:
            MissingBatchError: A requested partition was never written.
        """
        version = self.versions.current()
        return self._read(version, self._select(version, partitions))

    def paths(self, partitions: Iterable[PartitionValue] | None = None) -> list[str]:
        """Return the current version's data directories, which any Parquet reader can open."""
        version = self.versions.current()
        return self._paths(version, self._select(version, partitions))

    def row_counts(
        self, partitions: Iterable[PartitionValue]
    ) -> dict[PartitionValue, int]:
        """Return the row count per partition. Runs a Spark job only for uncounted or uncompacted partitions."""
        version = self.versions.current()
        counts = {}
        uncounted = []
        for value in self._select(version, partitions):
            segment_counts = [
                None if segment.waiting else segment.rows
                for segment in version.parts[self._name_of(value)]
            ]
            counts[value] = 0 if None in segment_counts else sum(segment_counts)
            if None in segment_counts:
                uncounted.append(value)
        if uncounted:
            counts |= dict(
                self._read(version, uncounted)
                .groupBy(self.partition_by)
                .count()
                .collect()
            )
        return counts

    def file_sizes(self, partition: PartitionValue) -> list[int]:
        """Return the size in bytes of each current file in a partition, or an empty list if it does not exist."""
        folders = (
            Folder(self.spark, path)
            for path in self._paths(self.versions.current(), [partition])
        )
        return [
            file.size_bytes
            for folder in folders
            for file in folder.entries()
            if file.name.endswith(".parquet")
        ]

    def replace(
        self,
        rows: DataFrame,
        partitions: Iterable[PartitionValue],
        clustered: bool = False,
    ) -> None:
        """Overwrite only the given partitions with the matching ``rows``. Those with no matching rows are emptied."""
        if target_partitions := set(partitions):
            self.publish(
                self.stage(rows, target_partitions, clustered),
                replacing=target_partitions,
            )

    def append(self, rows: DataFrame) -> None:
        """Append rows to the table."""
        self.publish(self.stage(rows))

    def rewrite(
        self,
        partitions: Iterable[PartitionValue],
        transform: Callable[[DataFrame], DataFrame],
        clustered: bool = False,
        verify: Callable[[DataFrame, DataFrame], None] | None = None,
    ) -> None:
        """Overwrite partitions with ``transform(existing_df)``. Output rows for other partitions are appended.

        Args:
            verify: Called with the existing and staged rows. Should raise to prevent publishing.

        Raises:
            ConflictError: A target partition was modified concurrently. The concurrent write is preserved.
        """
        version = self.versions.current()
        target_partitions = self._select(version, partitions)
        existing_df = self._read(version, target_partitions)
        staged_write = self.stage(transform(existing_df), clustered=clustered)
        try:
            if verify:
                paths = [
                    staged_write.folder.path_of(self._name_of(value))
                    for value in staged_write.rows
                ]
                verify(
                    existing_df,
                    self._from_files(self._scan(paths, self._file_schema(version))),
                )
            if self._paths(self.versions.current(), target_partitions) != self._paths(
                version, target_partitions
            ):
                raise ConflictError(self.location)
        except Exception:
            staged_write.folder.remove()
            raise
        self.publish(staged_write, replacing=target_partitions)

    def merge(
        self,
        changes_df: DataFrame,
        combine: Callable[[DataFrame, DataFrame], DataFrame],
    ) -> None:
        """Atomically rewrite the partitions affected by ``changes_df`` as ``combine(existing_df, changes_df)``."""
        affected_partitions = set(self.partitions())
        with ExitStack() as stack:
            if affected_partitions:
                # Cache the changes because they are read twice: to find the affected partitions, then to merge.
                stack.callback(changes_df.persist().unpersist)
                affected_partitions &= {
                    value
                    for (value,) in changes_df.select(self.partition_by)
                    .distinct()
                    .collect()
                }
            self.rewrite(
                affected_partitions,
                lambda existing_df: combine(existing_df, changes_df),
            )

    def stage(
        self,
        rows: DataFrame,
        partitions: Collection[PartitionValue] | None = None,
        clustered: bool = False,
    ) -> StagedWrite:
        """Write rows without publishing them, optionally filtered to the given partitions.

        Args:
            clustered: Each task already holds few table partitions, so no shuffle is needed to avoid small files.
        """
        if partitions is not None:
            rows = rows.filter(is_one_of(self.partition_by, partitions))
        if not clustered and (partitions is None or len(partitions) > 1):
            # Rebalancing lets Spark split a large partition across tasks according to its size.
            rows = rows.hint("rebalance", self.partition_by)
        folder = self.versions.new_write()
        return self.draft_of(
            folder,
            _write_partitions(
                self._to_files(rows), folder, [self.partition_by], partitions or ()
            ),
        )

    def draft_of(
        self, folder: ManagedFolder, counts: Mapping[PartitionValue, int]
    ) -> StagedWrite:
        """Build a `StagedWrite` from a write directory and any known row counts."""
        written_partitions = (
            self._value_of(name)
            for name in folder.names()
            if name.startswith(f"{self.partition_by}=")
        )
        return StagedWrite(
            folder, {value: counts.get(value) for value in written_partitions}
        )

    def publish(
        self,
        staged_write: StagedWrite,
        replacing: Iterable[PartitionValue] = (),
        waiting: bool = False,
    ) -> None:
        """Atomically truncate the partitions in ``replacing`` and add the staged files to their partitions.

        Args:
            waiting: Mark the files as uncompacted, for tables that merge on read.
        """
        version = self.versions.current()
        segments = {**version.parts, **dict.fromkeys(map(self._name_of, replacing), ())}
        for value, row_count in staged_write.rows.items():
            name = self._name_of(value)
            segments[name] = (
                *segments.get(name, ()),
                PartitionSegment(staged_write.folder.name, row_count, waiting),
            )
        if segments != version.parts:
            self.versions.commit(
                replace(version, number=version.number + 1, parts=segments)
            )

    def _file_schema(self, version: TableVersion) -> StructType:
        return self.schema

    def _to_files(self, rows: DataFrame) -> DataFrame:
        return rows.to(self.schema)

    def _from_files(self, rows: DataFrame) -> DataFrame:
        return rows

    def _read(
        self, version: TableVersion, partitions: list[PartitionValue]
    ) -> DataFrame:
        return self._from_files(
            self._scan(self._paths(version, partitions), self._file_schema(version))
        )

    def _scan(self, paths: list[str], schema: StructType) -> DataFrame:
        if not paths:
            return create_small_df(self.spark, [], schema.toNullable().toDDL())
        data_folder = self.versions.data

        def read_parquet(session: SparkSession) -> DataFrame:
            return (
                session.read.schema(schema)
                .option("basePath", data_folder.path)
                .parquet(*paths)
                .select(schema.names)
            )

        return tasks.scan_with_small_splits(
            self.spark,
            sum(
                data_folder.size_of(path.removeprefix(f"{data_folder.path}/"))
                for path in paths
            ),
            read_parquet,
        )

    def _select(
        self, version: TableVersion, partitions: Iterable[PartitionValue] | None
    ) -> list[PartitionValue]:
        if partitions is None:
            return sorted(map(self._value_of, version.parts))
        requested = sorted(set(partitions))
        if missing := [
            value for value in requested if self._name_of(value) not in version.parts
        ]:
            raise MissingBatchError(self.location, missing)
        return requested

    def _paths(
        self, version: TableVersion, partitions: list[PartitionValue]
    ) -> list[str]:
        return [
            self.versions.data.path_of(f"{segment.write}/{name}")
            for name in map(self._name_of, partitions)
            for segment in version.parts.get(name, ())
        ]

    def _name_of(self, partition: PartitionValue) -> str:
        return f"{self.partition_by}={partition}"

    def _value_of(self, name: str) -> PartitionValue:
        parse = (
            date.fromisoformat
            if self.schema[self.partition_by].dataType == DateType()
            else int
        )
        return parse(name.partition("=")[2])


class JointWrite:
    """A single write that fans out to several batch-partitioned tables, using one directory move per table.

    As a context manager, it writes on entry and on exit deletes any files that were not moved to a table.

    Args:
        rows: Rows with the file columns of all target tables, clustered by batch.
        routing_column: The column that names each row's target table.
        dates: The batch dates for which to count the first table's rows.
    """

    def __init__(
        self,
        rows: DataFrame,
        routing_column: str,
        tables: Mapping[str, PartitionedTable],
        dates: Collection[date],
    ) -> None:
        self._rows = rows
        self._route = routing_column
        self._tables = tables
        self._dates = dates
        self._first = next(iter(tables))
        self._folder = tables[self._first].versions.new_write()
        self._counts: dict[PartitionValue, int] = {}

    def __enter__(self) -> "JointWrite":
        is_first_table = f"`{self._route}` = '{self._first}'"
        self._counts = _write_partitions(
            self._rows,
            self._folder,
            [self._route, BATCH_COLUMN],
            self._dates,
            where=is_first_table,
        )
        return self

    def __exit__(self, *_: object) -> None:
        self._folder.remove()

    def read(self) -> DataFrame:
        """Read back all written rows. Only valid until `hand_over` moves the files."""
        folder, schema = self._folder, self._rows.schema
        size_bytes = sum(map(folder.size_of, folder.names()))
        return tasks.scan_with_small_splits(
            folder.spark,
            size_bytes,
            lambda session: session.read.schema(schema).parquet(folder.path),
        )

    def hand_over(self, name: str) -> StagedWrite:
        """Move one table's files into its data directory and return the staged write, ready to publish."""
        table = self._tables[name]
        subfolder = f"{self._route}={name}"
        folder = table.versions.new_write()
        if self._folder.holds(subfolder):
            self._folder.move(subfolder, table.versions.data, folder.name)
        return table.draft_of(folder, self._counts if name == self._first else {})


def _write_partitions(
    rows: DataFrame,
    folder: ManagedFolder,
    partition_by: list[str],
    values_to_count: Collection[PartitionValue],
    where: str = "true",
) -> dict[PartitionValue, int]:
    """Write partitioned Parquet and count the rows matching ``where`` per given value of the last partition column."""
    values_to_count = (
        list(values_to_count) if len(values_to_count) <= OBSERVED_PARTITIONS else []
    )
    observation = Observation()
    if values_to_count:
        # Observe immediately before the write so each task's metrics are counted once, even if it is retried.
        rows = rows.observe(
            observation,
            count_by_value(partition_by[-1], values_to_count, where).alias("rows"),
        )
    try:
        writer = rows.write.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", "false"
        )
        writer.parquet(folder.path, partitionBy=partition_by)
    except Exception:
        folder.remove()
        raise
    metrics = observed(observation) if values_to_count else {}
    return dict(zip(values_to_count, metrics["rows"], strict=True)) if metrics else {}


class ExternalTable:
    """Batches stored outside the lake, which a pipeline stage can read in place of a lake layer."""

    def __init__(self, rows: DataFrame) -> None:
        self.rows = rows

    @cached_property
    def _dates(self) -> list[date]:
        return collect_batch_dates(self.rows)

    def partitions(self) -> list[date]:
        """Return the table's batch dates in sorted order."""
        return list(self._dates)

    def read(self, partitions: Iterable[date] | None = None) -> DataFrame:
        """Read all batches or only the given ones. Raise `MissingBatchError` if a requested batch is missing."""
        if partitions is None:
            return self.rows
        requested = set(partitions)
        if missing := requested.difference(self._dates):
            raise MissingBatchError("the external table", missing)
        return self.rows.filter(is_one_of(BATCH_COLUMN, requested))


def collect_batch_dates(rows: DataFrame) -> list[date]:
    """Collect the distinct processing dates in sorted order. The result has at most one entry per calendar day."""
    return sorted(
        day for (day,) in rows.select(BATCH_COLUMN).dropna().distinct().collect()
    )
