"""Base classes and shared helpers for streaming jobs."""

from abc import ABC, abstractmethod
from collections.abc import Callable
from functools import cached_property
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from towerlake.schemas import BATCH_COLUMN
from towerlake.session import create_isolated_session
from towerlake.settings import DEFAULT_SETTINGS, Settings
from towerlake.sources.lake import Lake
from towerlake.sources.scratch import create_small_df
from towerlake.sources.tables import PartitionedTable

# Spark ignores files older than the newest file by more than maxFileAge. This value effectively disables that limit.
UNLIMITED_FILE_AGE = "36500d"

_SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"


def read_parquet_stream(spark: SparkSession, path: str, ddl: str) -> DataFrame:
    """Stream the Parquet files that are moved into a directory or its subdirectories."""
    return (
        spark.readStream.schema(ddl)
        .options(recursiveFileLookup=True, maxFileAge=UNLIMITED_FILE_AGE)
        .parquet(path)
    )


class StreamJob(ABC):
    """A streaming query whose checkpoint and output are stored in a lake.

    Attributes:
        name: The name of the job's checkpoint directory.
        input_schema: The required schema of the input stream.
        tidy_every: The number of micro-batches between cleanups of expired files.
    """

    name: str
    input_schema: str
    tidy_every = 256

    def __init__(self, lake: Lake, settings: Settings = DEFAULT_SETTINGS) -> None:
        self.lake = lake
        self.settings = settings

    def start(
        self, stream_df: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        """Start or resume the query. With no ``trigger_interval`` (e.g. ``"1 minute"``), stop once caught up."""
        trigger = (
            {"processingTime": trigger_interval}
            if trigger_interval
            else {"availableNow": True}
        )
        checkpoint_path = (self.lake.root / "checkpoints").path_of(self.name)
        return (
            self._writer(stream_df)
            .option("checkpointLocation", checkpoint_path)
            .trigger(**trigger)
            .start()
        )

    @abstractmethod
    def read(self) -> DataFrame:
        """Read the output written so far."""

    @abstractmethod
    def _writer(self, stream_df: DataFrame) -> DataStreamWriter:
        """Build the streaming query and configure its sink."""

    def _per_increment(
        self, writer: DataStreamWriter, write_batch: Callable[[DataFrame, int], None]
    ) -> DataStreamWriter:
        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            write_batch(batch_df, batch_id)
            if (batch_id + 1) % self.tidy_every == 0:
                self.lake.remove_unused()

        return writer.foreachBatch(process_batch)


class AppendJob(StreamJob):
    """Appends rows through Spark's file sink, whose metadata log guarantees exactly-once output.

    Attributes:
        path: The table directory, relative to the lake root.
    """

    path: str
    output_schema: str

    def read(self) -> DataFrame:
        folder = self.lake.root / self.path
        if not any(name.startswith(f"{BATCH_COLUMN}=") for name in folder.names()):
            return create_small_df(self.lake.spark, [], self.output_schema)
        return self.lake.spark.read.schema(self.output_schema).parquet(folder.path)

    @abstractmethod
    def _rows(self, stream_df: DataFrame) -> DataFrame:
        """Transform the input stream into the rows to append."""

    def _writer(self, stream_df: DataFrame) -> DataStreamWriter:
        writer = (
            self._rows(stream_df)
            .writeStream.format("parquet")
            .partitionBy(BATCH_COLUMN)
        )
        return writer.option("path", self.lake.root.path_of(self.path))


class UpsertJob(StreamJob):
    """Runs a streaming aggregation and upserts the groups updated by each micro-batch.

    Attributes:
        path: The table directory, relative to the lake root.
        keys: The columns that identify a group, used as the upsert key.
        partition_by: A date or bucket column derived from the keys. A micro-batch rewrites only affected partitions.
        state_partitions: The maximum number of state stores. Spark defaults to one per shuffle partition regardless
            of the number of groups, and each store writes files on every micro-batch.
    """

    path: str
    output_schema: str
    keys: tuple[str, ...]
    partition_by: str
    state_partitions: int

    def start(
        self, stream_df: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        spark = stream_df.sparkSession
        view_name = f"stream_{uuid4().hex}"
        num_partitions = min(
            self.state_partitions, int(spark.conf.get(_SHUFFLE_PARTITIONS_KEY))
        )
        # Override the setting in an isolated session, passing the stream to it through a global temp view.
        stream_df.createGlobalTempView(view_name)
        try:
            isolated_df = create_isolated_session(
                spark, {_SHUFFLE_PARTITIONS_KEY: str(num_partitions)}
            ).table(f"global_temp.{view_name}")
        finally:
            spark.catalog.dropGlobalTempView(view_name)
        return super().start(isolated_df, trigger_interval)

    @cached_property
    def table(self) -> PartitionedTable:
        """The target table."""
        return PartitionedTable(
            self.lake.root / self.path, self.output_schema, self.partition_by
        )

    def read(self) -> DataFrame:
        return self.table.read()

    @abstractmethod
    def _aggregate(self, stream_df: DataFrame) -> DataFrame:
        """Aggregate the stream to one row per key."""

    def _writer(self, stream_df: DataFrame) -> DataStreamWriter:
        writer = self._aggregate(stream_df).writeStream.outputMode("update")
        return self._per_increment(
            writer, lambda changes_df, _: self.table.merge(changes_df, self._upsert)
        )

    def _upsert(self, existing_df: DataFrame, changes_df: DataFrame) -> DataFrame:
        return existing_df.join(changes_df, list(self.keys), "anti").unionByName(
            changes_df
        )


class MergeOnReadJob(StreamJob):
    """Writes each micro-batch as a delta, merges deltas on read, and periodically compacts them into the base table.

    Writing a delta reads no existing data, so its cost scales with the micro-batch size. Each delta overwrites one
    slot of a ring buffer, which is compacted before its slots are reused. Both steps are idempotent.

    Attributes:
        table: The base table, partitioned by a date or date bucket column that the changes also contain.
        change_schema: The schema of the changes.
        fold_every: The number of ring buffer slots, and therefore of micro-batches between compactions.
    """

    table: PartitionedTable
    change_schema: str
    fold_every = 32

    def fold(self) -> None:
        """Compact pending changes into the base table. Must not run concurrently with the stream."""
        pending_df = self._waiting()
        (last_batch_id,) = pending_df.agg(F.max("increment")).first()
        if last_batch_id is not None:
            self.table.merge(pending_df.drop("increment"), self._combine)
            (self._deltas.folder / "_folded").write_text(str(last_batch_id), "")

    def current(self) -> DataFrame:
        """Return the base table with pending changes applied. Only the affected partitions are merged."""
        changes_df = self._waiting().drop("increment")
        affected_partitions = {
            value
            for (value,) in changes_df.select(self.table.partition_by)
            .dropna()
            .distinct()
            .collect()
        }
        existing_partitions = set(self.table.partitions())
        merged_df = self._combine(
            self.table.read(existing_partitions & affected_partitions), changes_df
        ).to(self.table.schema)
        return self.table.read(existing_partitions - affected_partitions).unionByName(
            merged_df
        )

    @abstractmethod
    def _changes(self, batch_df: DataFrame) -> DataFrame:
        """Compute the changes to write for one micro-batch."""

    @abstractmethod
    def _combine(self, existing_df: DataFrame, changes_df: DataFrame) -> DataFrame:
        """Merge changes into the existing rows. Must be idempotent, as they may already have been applied."""

    @cached_property
    def _deltas(self) -> PartitionedTable:
        folder = self.lake.root / f"live/{self.name}_changes"
        return PartitionedTable(
            folder, f"{self.change_schema}, increment bigint, slot int", "slot"
        )

    def _waiting(self) -> DataFrame:
        compacted_batch_ids = [
            int(name)
            for name in (self._deltas.folder / "_folded").names()
            if name.isdigit()
        ]
        return (
            self._deltas.read()
            .filter(col("increment") > max(compacted_batch_ids, default=-1))
            .drop("slot")
        )

    def _writer(self, stream_df: DataFrame) -> DataStreamWriter:
        return self._per_increment(stream_df.writeStream, self._store)

    def _store(self, batch_df: DataFrame, batch_id: int) -> None:
        slot = batch_id % self.fold_every
        changes_df = self._changes(batch_df).withColumns(
            {"increment": lit(batch_id), "slot": lit(slot)}
        )
        self._deltas.replace(changes_df, [slot])
        if slot == self.fold_every - 1:
            self.fold()
