"""Input tables for the built-in queries."""

from pyspark.sql import DataFrame, SparkSession

from towerlake import tasks
from towerlake.operators.history import History
from towerlake.sources.folders import Folder
from towerlake.sources.lake import Lake
from towerlake.sources.landing import Landing


class Dataset:
    """A directory of extracts, each stored as ``<name>.parquet``, or the root of a lake.

    A lake provides two of the tables: bronze as ``raw_readings`` and silver as ``reading_history``.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.folder = Folder(spark, path)

    def raw_readings(self) -> DataFrame:
        """Read the bronze rows: the five required columns as strings, plus ``source_order`` and lineage columns."""
        return (
            self._lake().bronze.read()
            if self.folder.holds("bronze")
            else self._read("raw_readings")
        )

    def resent_readings(self) -> DataFrame:
        """Read the bronze rows of redelivered batches."""
        return self._read("resent_readings")

    def reading_history(self) -> DataFrame:
        """Read the silver rows written by earlier loads."""
        if not self.folder.holds("silver"):
            return self._read("reading_history")
        silver = self._lake().silver
        return silver.read().select(silver.schema.names)

    def settled_history(self) -> History:
        """Return the deduplicated reading history over the date range of its batches."""
        return History.settle(self.reading_history())

    def events(self) -> DataFrame:
        """Read the events table, which is unrelated to readings and is used by the generic table checks."""
        return self._read("events")

    def run_requests(self) -> DataFrame:
        """Read the daily load requests: ``request_id``, ``requested_at``, ``run_type`` and unparsed ``run_date``."""
        return self._read("run_requests")

    def landing_files(self) -> DataFrame:
        """Read the file listing of the landing directory."""
        return self._read("landing_files")

    def landing(self) -> Landing:
        """Return the file listing of the landing directory together with the lines of its files."""
        return Landing(self.landing_files(), self._read("landing_lines"))

    def _lake(self) -> Lake:
        return Lake(self.spark, self.folder.path)

    def _read(self, name: str) -> DataFrame:
        file_name = f"{name}.parquet"
        path = self.folder.path_of(file_name)
        return tasks.scan_with_small_splits(
            self.spark,
            self.folder.size_of(file_name),
            lambda session: session.read.parquet(path),
        )
