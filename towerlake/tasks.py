"""Helpers to bound the number of rows per task, regardless of input size.

Spark sizes tasks by compressed bytes, and a reading compresses to about ten bytes. By default a task therefore gets
millions of readings, which take gigabytes of memory when sorted or hashed.
"""

import math
import re
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from towerlake.session import SPARK_CONF, hand_over, create_isolated_session

# Target row count for a task that sorts or hashes readings.
TASK_ROWS = 500_000
# Maximum bytes such a task reads from files and from a shuffle, respectively.
SPLIT_BYTES = 16 << 20
SHUFFLE_PARTITION_BYTES = 8 << 20

_MAX_PARTITION_BYTES_KEY = "spark.sql.files.maxPartitionBytes"
_ADVISORY_PARTITION_SIZE_KEY = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
_SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"
_MAX_CONCURRENT_WRITERS_KEY = "spark.sql.maxConcurrentOutputFileWriters"


def spread(rows: DataFrame, size: int, *keys: str) -> DataFrame:
    """Repartition by ``keys`` into enough partitions for up to ``size`` rows. Rows per key must be bounded."""
    if size <= TASK_ROWS:
        return rows.repartition(*keys)
    return rows.repartition(
        max(
            math.ceil(size / TASK_ROWS),
            rows.sparkSession.sparkContext.defaultParallelism,
        ),
        *keys,
    )


def with_small_shuffle_partitions(rows: DataFrame, size: int) -> DataFrame:
    """Use small partitions in all downstream shuffles. Intended for a job over ``size`` rows that runs immediately.

    Unlike `spread`, this preserves partial aggregation before the shuffle, which reduces skew from hot keys.
    """
    if size <= TASK_ROWS:
        return rows
    spark = rows.sparkSession
    num_partitions = max(
        math.ceil(size / TASK_ROWS), int(spark.conf.get(_SHUFFLE_PARTITIONS_KEY))
    )
    shuffle_conf = {
        _SHUFFLE_PARTITIONS_KEY: str(num_partitions),
        _ADVISORY_PARTITION_SIZE_KEY: _cap_size_setting(
            spark, _ADVISORY_PARTITION_SIZE_KEY, SHUFFLE_PARTITION_BYTES
        ),
    }
    return hand_over(
        rows, create_isolated_session(spark, get_small_split_conf(spark) | shuffle_conf)
    )


def with_concurrent_writers(rows: DataFrame) -> DataFrame:
    """Keep one file open per output partition to avoid a sort on write. Use when each task writes few partitions."""
    if rows.sparkSession.conf.get(_MAX_CONCURRENT_WRITERS_KEY) != "0":
        return rows
    return hand_over(
        rows,
        create_isolated_session(
            rows.sparkSession,
            {_MAX_CONCURRENT_WRITERS_KEY: SPARK_CONF[_MAX_CONCURRENT_WRITERS_KEY]},
        ),
    )


def get_small_split_conf(spark: SparkSession) -> dict[str, str]:
    """Return the session config that caps the input split size of file scans."""
    return {
        _MAX_PARTITION_BYTES_KEY: _cap_size_setting(
            spark, _MAX_PARTITION_BYTES_KEY, SPLIT_BYTES
        )
    }


def scan_with_small_splits(
    spark: SparkSession, size_bytes: int, read: Callable[[SparkSession], DataFrame]
) -> DataFrame:
    """Read files totalling ``size_bytes`` in small splits. A scan keeps the split size of the session that created it."""
    if size_bytes <= SPLIT_BYTES:
        return read(spark)
    return hand_over(
        read(create_isolated_session(spark, get_small_split_conf(spark))), spark
    )


def _cap_size_setting(spark: SparkSession, setting: str, limit: int) -> str:
    number, unit = re.fullmatch(
        r"(\d+)([kmgtp]?)b?", spark.conf.get(setting).strip().lower()
    ).groups()
    return str(min(int(number) * 1024 ** "bkmgtp".index(unit or "b"), limit))
