"""Watching what a job writes."""

from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path
from typing import NamedTuple
from unittest.mock import patch

import pyarrow.parquet as pq
from pyspark.sql import DataFrameWriter


class CapturedWrite(NamedTuple):
    """One Parquet write: its physical plan, its columns, and the rows in the files that it made."""

    plan: str
    columns: list[str]
    rows: int


@contextmanager
def parquet_writes() -> Iterator[list[CapturedWrite]]:
    """Record every Parquet write within the block, intermediate tables included."""
    writes, write = [], DataFrameWriter.parquet

    def recording(writer, path, **options):
        write(writer, path, **options)
        rows = sum(
            pq.read_metadata(file).num_rows
            for file in Path(path.removeprefix("file:")).rglob("part-*")
        )
        writes.append(
            CapturedWrite(
                writer._df._jdf.queryExecution().executedPlan().toString(),
                writer._df.columns,
                rows,
            )
        )

    with patch.object(DataFrameWriter, "parquet", recording):
        yield writes
