"""Replay a stored table through a streaming job, for backfills or for testing against known input."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, pmod, xxhash64
from pyspark.sql.types import StructType

from towerlake import tasks
from towerlake.session import create_isolated_session
from towerlake.sources.scratch import create_workspace
from towerlake.streaming.base import MergeOnReadJob, StreamJob, read_parquet_stream


def replay_in_micro_batches(
    job_factory: Callable[[], StreamJob], df: DataFrame, num_batches: int = 3
) -> DataFrame:
    """Replay all rows as micro-batches in arbitrary order and return the job's final output.

    The job stops after each micro-batch, and a new instance resumes from persisted state alone. The job must not
    have run before.
    """
    job = job_factory()
    workspace = create_workspace(df.sparkSession, "replay")
    workspace.remove_at_exit()
    staging_dir = workspace / "waiting"
    input_dir = workspace / "inbox"
    df = df.select(StructType.fromDDL(job.input_schema).names)
    batch_index = pmod(xxhash64(*df.columns), lit(num_batches))
    tasks.with_concurrent_writers(
        df.withColumn("increment", batch_index)
    ).write.parquet(staging_dir.path, partitionBy="increment")

    session = create_isolated_session(
        df.sparkSession, tasks.get_small_split_conf(df.sparkSession)
    )
    for name in staging_dir.names():
        if name.startswith("increment="):
            staging_dir.move(name, input_dir, name.replace("=", "-"))
            job.start(
                read_parquet_stream(session, input_dir.path, job.input_schema)
            ).awaitTermination()
            job = job_factory()
    if isinstance(job, MergeOnReadJob):
        job.fold()
    return job.read()
