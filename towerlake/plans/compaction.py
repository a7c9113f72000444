"""Compaction of the small files created by appends to a readings table."""

import math
from collections.abc import Iterable
from datetime import date
from functools import partial
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, pmod, struct, to_json, xxhash64

from towerlake.errors import LoadError
from towerlake.operators.joins import per_day
from towerlake.schemas import BATCH_COLUMN
from towerlake.sources.scratch import create_small_df
from towerlake.sources.tables import PartitionedTable

# A batch is allowed one file, plus one per SMALL_BYTES of data, before it needs compaction.
SMALL_BYTES = 64 << 20
TARGET_BYTES = 112 << 20


def compact(table: PartitionedTable, dates: Iterable[date] | None = None) -> list[date]:
    """Compact only the batches in ``dates`` (default: all) that have too many files, and return their dates.

    New files are written once, read back and verified against the old files, and then swapped in atomically.
    A run interrupted before the swap changes nothing, and the next run redoes the work.

    Raises:
        LoadError: Verification failed, or rows were appended to a batch concurrently. The old files are kept.
    """
    dates = table.partitions() if dates is None else list(dates)
    compacted_dates = set()
    # Compaction reduces the total size, so a batch may need fewer files than first estimated.
    while target_counts := _get_target_file_counts(table, dates):
        table.rewrite(
            target_counts,
            partial(_repartition_by_output_file, files=target_counts),
            clustered=True,
            verify=_verify_compaction,
        )
        compacted_dates |= set(target_counts)
        dates = [
            day
            for day, num_files in target_counts.items()
            if num_files > 1 and len(table.file_sizes(day)) <= num_files
        ]
    return sorted(compacted_dates)


def _get_target_file_counts(
    table: PartitionedTable, dates: list[date]
) -> dict[date, int]:
    sizes_by_date = {day: table.file_sizes(day) for day in dates}
    fragmented = {
        day: sizes
        for day, sizes in sizes_by_date.items()
        if len(sizes) > 1 + sum(sizes) / SMALL_BYTES
    }
    return {
        day: math.ceil(sum(sizes) / TARGET_BYTES) for day, sizes in fragmented.items()
    }


def _repartition_by_output_file(rows: DataFrame, files: dict[date, int]) -> DataFrame:
    offsets = list(accumulate(files.values(), initial=0))
    layout_df = create_small_df(
        rows.sparkSession,
        zip(files, files.values(), offsets),
        f"{BATCH_COLUMN} date, files int, first int",
    )
    partition_id = col("first") + pmod(xxhash64("source_order"), "files").cast("int")
    return rows.join(per_day(layout_df), BATCH_COLUMN).repartitionById(
        offsets[-1], partition_id
    )


def _verify_compaction(old: DataFrame, new: DataFrame) -> None:
    def compute_checksums(rows: DataFrame) -> list:
        row_hash = xxhash64(
            to_json(struct("*"), {"timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSSXXX"})
        )
        return sorted(
            rows.groupBy(BATCH_COLUMN)
            .agg(count("*"), F.sum(row_hash.cast("decimal(38, 0)")))
            .collect()
        )

    if compute_checksums(old) != compute_checksums(new):
        raise LoadError("the merged files differ from the stored ones")
