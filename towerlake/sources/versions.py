"""Manifest-based table versioning.

Data files are immutable. Each write gets its own directory, and a small numbered manifest lists the writes that make
up each partition::

    _data/write=<id>/processing_date=<day>/part-*.parquet
    _manifests/<number>.json

A change is committed atomically by renaming its manifest into place. Readers therefore see either the old or the new
snapshot, a failed writer leaves the table unchanged, and in-flight reads keep using their original files.
Both directories are hidden, so a reader that ignores the manifest sees no rows instead of rows from every version.
"""

import json
from collections.abc import Mapping
from dataclasses import dataclass, field
from datetime import UTC, datetime, timedelta
from functools import cached_property
from itertools import pairwise
from typing import NamedTuple

from towerlake.errors import ConflictError
from towerlake.sources.folders import Folder, ManagedFolder

# How long superseded files are retained for in-flight reads.
RETENTION_PERIOD = timedelta(hours=6)

MANIFESTS_DIR = "_manifests"
DATA_DIR = "_data"
_MAX_READ_LENGTH = (1 << 31) - 1


class PartitionSegment(NamedTuple):
    """One write's files in a partition. ``rows`` is the row count, if known; ``waiting`` marks them as uncompacted."""

    write: str
    rows: int | None = None
    waiting: bool = False


@dataclass(frozen=True)
class TableVersion:
    """A snapshot of a table.

    Attributes:
        parts: Segments keyed by partition directory name. A partition with no segments exists but is empty.
        added_columns: Columns added to the declared schema through schema evolution.
    """

    number: int = 0
    parts: Mapping[str, tuple[PartitionSegment, ...]] = field(default_factory=dict)
    added_columns: tuple[str, ...] = ()


class VersionStore:
    """Manages the manifests and write directories of one table."""

    def __init__(self, table: Folder) -> None:
        self._table = table
        self._latest = TableVersion()

    @cached_property
    def data(self) -> Folder:
        """The parent directory of all writes."""
        return self._table / DATA_DIR

    @cached_property
    def _manifests(self) -> Folder:
        return self._table / MANIFESTS_DIR

    def current(self) -> TableVersion:
        """Return the latest committed version."""
        # Manifests are numbered consecutively and deleted oldest first, so most calls avoid a directory listing.
        cached_number = self._latest.number
        if self._manifests.holds(
            _manifest_file_name(cached_number + 1)
        ) or not self._manifests.holds(_manifest_file_name(cached_number)):
            names = list(filter(_is_manifest, self._manifests.names()))
            self._latest = self._read(names[-1]) if names else TableVersion()
        return self._latest

    def new_write(self) -> ManagedFolder:
        """Return a staging location that is not yet visible to readers. The writer must create the directory."""
        return ManagedFolder(
            self.data, f"write={datetime.now(UTC):%Y%m%dT%H%M%S}", create=False
        )

    def commit(self, version: TableVersion) -> None:
        """Commit a new version. Its number must be one greater than that of its base version.

        Raises:
            ConflictError: Another writer already committed this version number.
        """
        if self._manifests.holds(_manifest_file_name(version.number)):
            raise ConflictError(self._table.path)
        manifest = {"partitions": version.parts, "added_columns": version.added_columns}
        self._manifests.write_text(
            _manifest_file_name(version.number), json.dumps(manifest, sort_keys=True)
        )
        self._latest = version

    def unused(self, grace: timedelta = RETENTION_PERIOD) -> list[str]:
        """List the paths of superseded data, incomplete writes and expired manifests.

        Args:
            grace: Retention period. Files that were current or being written within it are excluded. It should exceed
                the duration of the longest read and the longest write.
        """
        return [
            self._table.path_of(name)
            for name in self._unused(datetime.now(UTC) - grace)
        ]

    def remove_unused(self, grace: timedelta = RETENTION_PERIOD) -> list[str]:
        """Delete the `unused` paths created by this process and return the remaining ones."""
        remaining = [
            name
            for name in self._unused(datetime.now(UTC) - grace)
            if not self._table.remove_if_own(name)
        ]
        return [self._table.path_of(name) for name in remaining]

    def _unused(self, cutoff: datetime) -> list[str]:
        entries = self._manifests.entries()
        manifests = [entry for entry in entries if _is_manifest(entry.name)]
        uncommitted = [
            entry.name
            for entry in entries
            if not _is_manifest(entry.name) and entry.modified_at <= cutoff
        ]
        expired = [
            older.name
            for older, newer in pairwise(manifests)
            if newer.modified_at <= cutoff
        ]
        referenced_partitions: dict[str, set[str]] = {}
        for name in {entry.name for entry in manifests}.difference(expired):
            for partition, segments in self._read(name).parts.items():
                for segment in segments:
                    referenced_partitions.setdefault(segment.write, set()).add(
                        partition
                    )

        unused_paths = [f"{MANIFESTS_DIR}/{name}" for name in expired + uncommitted]
        for write in self.data.entries():
            if write.name in referenced_partitions:
                superseded = {
                    name for name in (self.data / write.name).names() if "=" in name
                } - referenced_partitions[write.name]
                unused_paths += [
                    f"{DATA_DIR}/{write.name}/{name}" for name in sorted(superseded)
                ]
            elif write.modified_at <= cutoff:
                unused_paths.append(f"{DATA_DIR}/{write.name}")
        return unused_paths

    def _read(self, name: str) -> TableVersion:
        manifest = json.loads(self._manifests.head(name, _MAX_READ_LENGTH))
        segments = {
            partition: tuple(PartitionSegment(*entry) for entry in entries)
            for partition, entries in manifest["partitions"].items()
        }
        return TableVersion(
            int(name.removesuffix(".json")), segments, tuple(manifest["added_columns"])
        )


def _manifest_file_name(version_number: int) -> str:
    return f"{version_number:012d}.json"


def _is_manifest(name: str) -> bool:
    return name.removesuffix(".json").isdigit()
