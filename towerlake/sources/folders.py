"""Directory listing and small-file I/O for any file system accessible to the Spark session."""

from contextlib import closing
from dataclasses import dataclass
from datetime import UTC, datetime
from uuid import uuid4

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession

from towerlake.errors import UnreadableFileError

# Paths created by this process and not yet deleted. The library never deletes any other path.
_owned_paths: set[str] = set()


@dataclass(frozen=True)
class FileEntry:
    """Metadata for a file or folder in a directory listing."""

    name: str
    is_folder: bool
    size_bytes: int
    modified_at: datetime


def _status_to_entry(status) -> FileEntry:
    modified_at = datetime.fromtimestamp(status.getModificationTime() / 1000, UTC)
    return FileEntry(
        status.getPath().getName(), status.isDirectory(), status.getLen(), modified_at
    )


class Folder:
    """A folder identified by path or URI, accessed through Hadoop with the session's credentials."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._location = self._hadoop_path(self.path)
        self._file_system = self._location.getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def __truediv__(self, name: str) -> "Folder":
        return Folder(self.spark, self.path_of(name))

    def path_of(self, name: str) -> str:
        """Return the path of a child file or folder."""
        return f"{self.path}/{name}"

    def uri(self) -> str:
        """Return the folder's fully qualified URI, which is also valid outside this session."""
        return self._file_system.makeQualified(self._location).toUri().toString()

    def exists(self) -> bool:
        """Return whether the folder exists."""
        return self._file_system.exists(self._location)

    def holds(self, name: str) -> bool:
        """Return whether this folder contains a file or folder with the given name."""
        return self._file_system.exists(self._child(name))

    def names(self) -> list[str]:
        """Return the sorted names of direct children, or an empty list if the folder does not exist."""
        statuses = self._file_system.listStatus(self._location) if self.exists() else []
        return sorted(status.getPath().getName() for status in statuses)

    def entries(self) -> list[FileEntry]:
        """Return the direct children sorted by name, or an empty list if the folder does not exist."""
        statuses = self._file_system.listStatus(self._location) if self.exists() else []
        return sorted(map(_status_to_entry, statuses), key=lambda entry: entry.name)

    def entry(self, name: str) -> FileEntry | None:
        """Return a child's metadata, or None. Unlike Spark's sources, this distinguishes empty from missing files."""
        return (
            _status_to_entry(self._file_system.getFileStatus(self._child(name)))
            if self.holds(name)
            else None
        )

    def size_of(self, name: str) -> int:
        """Return the size in bytes of a file or of all files under a folder, or 0 if it does not exist."""
        return (
            self._file_system.getContentSummary(self._child(name)).getLength()
            if self.holds(name)
            else 0
        )

    def head(self, name: str, num_bytes: int) -> bytes:
        """Read up to ``num_bytes`` from the start of a file. Raise `UnreadableFileError` if the read fails."""
        try:
            with closing(self._file_system.open(self._child(name))) as stream:
                return bytes(stream.readNBytes(num_bytes))
        except Py4JJavaError as error:
            raise UnreadableFileError(
                f"cannot be opened: {error.java_exception.toString()}"
            ) from error

    def write_text(self, name: str, text: str) -> None:
        """Write a small file atomically by renaming a hidden temporary file, so readers never see a partial write."""
        temp_name = f".{uuid4().hex}.draft"
        with closing(self._file_system.create(self._child(temp_name))) as stream:
            stream.write(text.encode())
        self.move(temp_name, self, name)
        _owned_paths.add(self.path_of(name))

    def remove_if_own(self, name: str) -> bool:
        """Delete a file or folder under this one, but only if this process created it or its parent folder."""
        path = self.path_of(name)
        is_owned = path in _owned_paths or path.rpartition("/")[0] in _owned_paths
        if is_owned:
            self._file_system.delete(self._child(name), True)
            _owned_paths.discard(path)
        return is_owned

    def move(self, name: str, target: "Folder", new_name: str) -> None:
        """Move a file or folder to another folder on the same file system."""
        target.create()
        if not self._file_system.rename(self._child(name), target._child(new_name)):
            raise OSError(
                f"could not move {self.path_of(name)} to {target.path_of(new_name)}"
            )

    def create(self) -> None:
        """Create the folder and any missing parents."""
        self._file_system.mkdirs(self._location)

    def _child(self, name: str):
        return self._hadoop_path(self.path_of(name))


class ManagedFolder(Folder):
    """A new, uniquely named folder that this process owns and may therefore delete."""

    def __init__(self, parent: Folder, prefix: str, create: bool = True) -> None:
        self.name = f"{prefix}-{uuid4().hex}"
        super().__init__(parent.spark, parent.path_of(self.name))
        _owned_paths.add(self.path)
        if create:
            self.create()

    def remove(self) -> None:
        """Delete the folder immediately."""
        self._file_system.delete(self._location, True)
        _owned_paths.discard(self.path)

    def remove_at_exit(self) -> None:
        """Delete the folder when the Spark application exits."""
        self._file_system.deleteOnExit(self._location)
