"""Working space in the shared folder that the cluster names in ``spark.checkpoint.dir``."""

import tempfile
import time
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar
from functools import wraps

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from towerlake.sources.folders import Folder, ManagedFolder

OBSERVATION_SECONDS = 30

_intermediate_folders: ContextVar[list[ManagedFolder] | None] = ContextVar(
    "intermediate_tables", default=None
)


def get_shared_folder(spark: SparkSession) -> Folder:
    """Return the checkpoint directory shared by all executors. Only local sessions fall back to a temp directory."""
    sc = spark.sparkContext
    path = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not path:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="towerlake-"))
        path = sc.getCheckpointDir()
    return Folder(spark, path)


def create_workspace(spark: SparkSession, purpose: str) -> ManagedFolder:
    """Create a scratch directory for one job's tables."""
    return ManagedFolder(get_shared_folder(spark), f"towerlake-{purpose}")


def materialize(df: DataFrame) -> DataFrame:
    """Write a DataFrame to scratch storage and read it back, so it is computed once and survives executor loss.

    The files are deleted when the enclosing `intermediate_tables` block exits, or at application exit if there is none.
    """
    return _store(df, _intermediate_folders.get())


def materialize_and_count(
    df: DataFrame, weight: Column | None = None
) -> tuple[DataFrame, int]:
    """Materialize a DataFrame and compute its row count, or the sum of ``weight``, during the write."""
    observation = Observation()
    total = count("*") if weight is None else coalesce(F.sum(weight), lit(0))
    materialized_df = materialize(df.observe(observation, total.alias("total")))
    metrics = observed(observation)
    return materialized_df, (
        metrics["total"] if metrics else materialized_df.agg(total).first()[0]
    )


def observed(observation: Observation) -> dict:
    """Return the observed metrics of a completed job, or an empty dict on timeout.

    Metrics arrive through Spark's listener bus, which drops events when overloaded, so ``get`` could block forever.
    """
    future = observation._jo.future()
    deadline = time.monotonic() + OBSERVATION_SECONDS
    while time.monotonic() < deadline:
        if future.isCompleted():
            return observation.get
        time.sleep(0.002)
    return {}


def materialized(build: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Decorate a function to `materialize` its result and then delete its intermediate tables."""

    @wraps(build)
    def wrapper(*args, **kwargs) -> DataFrame:
        outer_scope = _intermediate_folders.get()
        with intermediate_tables():
            return _store(build(*args, **kwargs), outer_scope)

    return wrapper


def _store(df: DataFrame, scope: list[ManagedFolder] | None) -> DataFrame:
    workspace = create_workspace(df.sparkSession, "step")
    if scope is None:
        workspace.remove_at_exit()
    else:
        scope.append(workspace)
    path = workspace.path_of("rows")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def intermediate_tables() -> Iterator[None]:
    """Delete the tables materialized inside the block on exit, so long-running jobs do not leak scratch files."""
    workspaces: list[ManagedFolder] = []
    token = _intermediate_folders.set(workspaces)
    try:
        yield
    finally:
        _intermediate_folders.reset(token)
        for workspace in workspaces:
            workspace.remove()


def create_small_df(
    spark: SparkSession, rows: Iterable[Sequence], ddl: str
) -> DataFrame:
    """Create a small DataFrame (e.g. one row per batch) via Arrow, so reading it needs no Python workers."""
    schema = StructType.fromDDL(ddl)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )
