"""Spark sessions for the CLI and individual jobs. The library works with any session and time zone."""

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

SPARK_CONF = {
    "spark.sql.session.timeZone": "UTC",
    # The default, INT96, is slower to write and has no statistics for data skipping.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # A load generates more classes than the default codegen cache holds, so repeated loads would recompile them all.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Omit the stage ID from class names so identical classes across plans are compiled and JIT-warmed only once.
    "spark.sql.codegen.useIdInClassName": "false",
    # Shuffled readings compress to a few bytes each, so the 1 MB default would leave cores idle on small batches.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
    # Each task writes only a few partitions. One open writer per partition avoids a sort before the write.
    "spark.sql.maxConcurrentOutputFileWriters": "24",
    # Recording the Python call site of every column expression takes longer than planning a small batch.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, overrides: dict[str, str] | None = None
) -> SparkSession:
    """Return a session. The cluster, its memory and ``spark.checkpoint.dir`` come from ``spark-submit``."""
    builder = SparkSession.builder.appName("towerlake").config(
        map=SPARK_CONF | (overrides or {})
    )
    return (builder.master(master) if master else builder).getOrCreate()


def create_isolated_session(
    spark: SparkSession, overrides: dict[str, str]
) -> SparkSession:
    """Create a session with the same config plus overrides, so job settings do not affect other threads' queries."""
    isolated_session = spark.newSession()
    default_conf = isolated_session.conf.getAll
    for key, value in (spark.conf.getAll | overrides).items():
        if default_conf.get(key) != value and (
            isolated_session.conf.isModifiable(key) or not key.startswith("spark.")
        ):
            isolated_session.conf.set(key, value)
    return isolated_session


def hand_over(df: DataFrame, target_session: SparkSession) -> DataFrame:
    """Rebind a DataFrame to another session in the same application, so it runs with that session's config."""
    view_name = f"frame_{uuid4().hex}"
    df.createGlobalTempView(view_name)
    try:
        return target_session.table(f"global_temp.{view_name}")
    finally:
        df.sparkSession.catalog.dropGlobalTempView(view_name)
