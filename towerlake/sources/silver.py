"""Output tables of the cleaning stage: silver, which supports schema evolution, and quarantine."""

import re
from collections.abc import Iterable
from dataclasses import replace
from datetime import date
from functools import cached_property
from hashlib import sha256

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, struct, try_element_at
from pyspark.sql.types import StringType, StructField, StructType

from towerlake import schemas, tasks
from towerlake.operators import bronze, cleaning
from towerlake.sources.folders import Folder
from towerlake.sources.tables import PartitionedTable
from towerlake.sources.versions import TableVersion

# Cap schema evolution so that one malformed header cannot bloat every later query plan. Extra columns beyond the
# limit are still preserved in the `extra_columns` map and can be read with `SilverTable.extra`.
MAX_ADDED_COLUMNS = 1_000

# Names used in silver's data files and paths that are not part of its schema.
_RESERVED_COLUMNS = ("reason", "kept_source_order", "raw", "outcome", "write")
_SAFE_COLUMN_NAME_PATTERN = re.compile(r"(?!.*__)[a-z][a-z0-9_]{0,63}")


class SilverTable(PartitionedTable):
    """Cleaned readings, deduplicated within each batch.

    Each extra source column becomes a top-level string column, which allows column pruning. Adding one only updates
    the manifest, and it reads as null in older files. The ``extra_columns`` map is also retained, with the original
    column names from each row's source file.

    Streaming jobs append uncompacted (``waiting``) files, which may duplicate existing readings. These are
    deduplicated on read, so all readers see streamed rows immediately. `fold` compacts them permanently.
    """

    def __init__(self, folder: Folder) -> None:
        super().__init__(folder, schemas.SILVER)

    def added_columns(self) -> dict[str, str]:
        """Map the source name of each added column to its name in the table."""
        return {
            name: self.column_for(name)
            for name in self.versions.current().added_columns
        }

    def column_for(self, name: str) -> str:
        """Return the table column name for an extra column. The mapping is deterministic regardless of load order.

        Safe lowercase names that are not declared or reserved are unchanged. Others are sanitized and given a hash
        suffix, e.g. ``region__d3a008ef1335`` for ``Region``, because Spark column names are case-insensitive.
        """
        if _SAFE_COLUMN_NAME_PATTERN.fullmatch(name) and name not in (
            *self.schema.names,
            *_RESERVED_COLUMNS,
        ):
            return name
        sanitized_name = (
            re.sub(r"[^a-z0-9]+", "_", name[:40].lower()).strip("_") or "extra"
        )
        return f"{sanitized_name}__{sha256(name.encode()).hexdigest()[:12]}"

    def extra(self, name: str) -> Column:
        """Return an extra column by its exact source name, for use with a later `read`; null if no file had it."""
        added_names = self.versions.current().added_columns
        if name in added_names:
            return col(self.column_for(name))
        return (
            _get_extra_column(name)
            if len(added_names) >= MAX_ADDED_COLUMNS
            else lit(None).cast("string")
        )

    def add_columns(self, names: Iterable[str]) -> dict[str, Column]:
        """Add extra columns to the schema and return the expressions that populate them. Call before staging rows."""
        version, names = self.versions.current(), set(names)
        new_names = sorted(names.difference(version.added_columns))[
            : MAX_ADDED_COLUMNS - len(version.added_columns)
        ]
        added_names = tuple(sorted([*version.added_columns, *new_names]))
        if new_names:
            self.versions.commit(
                replace(version, number=version.number + 1, added_columns=added_names)
            )
        return {
            self.column_for(name): _get_extra_column(name)
            for name in added_names
            if name in names
        }

    def replace(
        self, df: DataFrame, partitions: Iterable[date], clustered: bool = False
    ) -> None:
        self.add_columns(bronze.get_extra_column_keys(df))
        super().replace(df, partitions, clustered)

    def append(self, df: DataFrame) -> None:
        self.add_columns(bronze.get_extra_column_keys(df))
        super().append(df)

    def fold(self) -> None:
        """Compact the batches that have uncompacted files, so reading them no longer requires a shuffle."""
        version = self.versions.current()
        if uncompacted_dates := self._waiting(version, self._select(version, None)):
            self.rewrite(uncompacted_dates, lambda deduplicated_df: deduplicated_df)

    def _waiting(self, version: TableVersion, dates: list[date]) -> list[date]:
        return [
            day
            for day in dates
            if any(segment.waiting for segment in version.parts[self._name_of(day)])
        ]

    def _read(self, version: TableVersion, partitions: list[date]) -> DataFrame:
        uncompacted_dates = self._waiting(version, partitions)
        compacted_df = super()._read(
            version, sorted(set(partitions).difference(uncompacted_dates))
        )
        if not uncompacted_dates:
            return compacted_df
        # Each write is already deduplicated, so a reading appears at most once per write.
        uncompacted_df = super()._read(version, uncompacted_dates)
        return compacted_df.unionByName(
            cleaning.deduplicate_readings(
                tasks.spread(uncompacted_df, uncompacted_df.count(), *schemas.BATCH_KEY)
            )
        )

    def _file_schema(self, version: TableVersion) -> StructType:
        added_fields = [
            StructField(self.column_for(name), StringType())
            for name in version.added_columns
        ]
        return StructType(self.schema.fields + added_fields)

    def _to_files(self, df: DataFrame) -> DataFrame:
        added_columns = (
            _get_extra_column(name).alias(column)
            for name, column in self.added_columns().items()
        )
        return df.to(self.schema).select("*", *added_columns)


class QuarantineTable(PartitionedTable):
    """Rows rejected during cleaning, with their raw values and rejection reason."""

    def __init__(self, folder: Folder) -> None:
        super().__init__(folder, schemas.QUARANTINE_SCHEMA)

    @cached_property
    def _stored(self) -> StructType:
        return StructType.fromDDL(schemas.QUARANTINE_FILES_SCHEMA)

    def _file_schema(self, version: TableVersion) -> StructType:
        return self._stored

    def _to_files(self, df: DataFrame) -> DataFrame:
        return df.withColumn("raw", struct(*schemas.REQUIRED_COLUMNS)).to(self._stored)

    def _from_files(self, df: DataFrame) -> DataFrame:
        return df.select("*", "raw.*").select(self.schema.names)


def _get_extra_column(name: str) -> Column:
    return try_element_at("extra_columns", lit(name))
