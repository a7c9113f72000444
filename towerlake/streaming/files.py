"""Load each daily file into all layers on arrival, instead of waiting for the scheduled run."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, current_timestamp, lit, replace, url_decode
from pyspark.sql.streaming import DataStreamWriter

from towerlake.operators import bronze
from towerlake.plans.daily_load import DailyLoad
from towerlake.sources.folders import Folder
from towerlake.sources.landing import FILES_SCHEMA, Landing
from towerlake.sources.tables import PartitionedTable, collect_batch_dates
from towerlake.streaming.base import UNLIMITED_FILE_AGE, StreamJob

_REJECTED_FILES_SCHEMA = "file_name string, cause string, missing_columns array<string>, rejected_at timestamp, increment int"


class FileLoader(StreamJob):
    """Runs the daily load for files discovered by a stream. Rejected files are recorded without failing the query.

    After a restart, Spark replays the last micro-batch; the load log identifies which files are already loaded.
    """

    name = "file_loader"
    input_schema = FILES_SCHEMA

    def __init__(
        self, load: DailyLoad, open_files: Callable[[DataFrame], Landing]
    ) -> None:
        """``open_files`` converts a micro-batch into a `Landing` with the listing and lines of its files."""
        super().__init__(load.lake, load.settings)
        self.load = load
        self.open_files = open_files
        self.rejected = PartitionedTable(
            self.lake.root / "quality/rejected_files",
            _REJECTED_FILES_SCHEMA,
            "increment",
        )

    @classmethod
    def for_folder(cls, load: DailyLoad, path: str) -> "FileLoader":
        """Create a loader for the stream returned by `watch_folder`.

        A zero-byte file triggers a micro-batch but produces no row, so empty files are found by listing the directory.
        """
        folder = Folder(load.lake.spark, path)

        def open_files(batch_df: DataFrame) -> Landing:
            empty_files = {
                entry.name
                for entry in folder.entries()
                if not entry.size_bytes and entry.name[0] not in "._"
            }
            return Landing.from_files(
                folder, {name for (name,) in batch_df.collect()} | empty_files
            )

        return cls(load, open_files)

    def read(self) -> DataFrame:
        return self.lake.gold_daily.read()

    def _writer(self, stream_df: DataFrame) -> DataStreamWriter:
        return self._per_increment(stream_df.writeStream, self._load_increment)

    def _load_increment(self, batch_df: DataFrame, batch_id: int) -> None:
        landing = self.open_files(batch_df)
        daily_files_df = bronze.classify_daily_files(landing.files).withColumnRenamed(
            "source_file", "file_name"
        )
        file_status_df = (
            landing.files.select("file_name")
            .join(daily_files_df, "file_name", "left")
            .fillna({"status": "bad_name"})
        )
        is_usable = col("status") == "usable"
        rejected_df = file_status_df.filter(~is_usable).withColumns(
            {
                "cause": col("status"),
                "rejected_at": current_timestamp(),
                "increment": lit(batch_id),
            }
        )
        previously_rejected_df = self.rejected.read(
            partition
            for partition in self.rejected.partitions()
            if partition < batch_id
        )
        self.rejected.replace(
            rejected_df.join(previously_rejected_df, ["file_name", "cause"], "anti"),
            [batch_id],
        )
        self.load.run_unloaded(
            landing, collect_batch_dates(daily_files_df.filter(is_usable))
        )


def watch_folder(spark: SparkSession, path: str) -> DataFrame:
    """Stream the ``file_name`` of each new file in a directory, without reading its contents.

    Files must appear atomically, e.g. through a rename. Spark emits each name once.
    """
    schema = "path string, modificationTime timestamp, length bigint, content binary"
    files_df = (
        spark.readStream.format("binaryFile")
        .schema(schema)
        .option("maxFileAge", UNLIMITED_FILE_AGE)
        .load(path)
    )
    return files_df.select(
        url_decode(replace("_metadata.file_name", lit("+"), lit("%2B"))).alias(
            "file_name"
        )
    )
