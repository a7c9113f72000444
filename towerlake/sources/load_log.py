"""Log of stage completions and failures per batch, used to plan restarts and backfills."""

import json
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from datetime import UTC, date, datetime
from enum import IntEnum
from typing import NamedTuple
from uuid import uuid4

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, max_by, struct, when

from towerlake.schemas import BATCH_COLUMN
from towerlake.sources.folders import Folder
from towerlake.sources.scratch import create_small_df

_LOAD_LOG_SCHEMA = """
    processing_date date, stage string, status string, row_count bigint, cause string, detail string,
    missing_columns array<string>, logged_at timestamp
"""


class Stage(IntEnum):
    """The pipeline stages, in execution order."""

    VALIDATE = 0
    BRONZE = 1
    SILVER = 2
    GOLD_HOURLY = 3
    GOLD_DAILY = 4

    @property
    def label(self) -> str:
        """The stage name used in logs and reports."""
        return self.name.lower()


_WRITING_STAGES = (Stage.BRONZE, Stage.SILVER, Stage.GOLD_HOURLY, Stage.GOLD_DAILY)


class Failure(NamedTuple):
    """The stage and cause of a batch failure.

    The cause is ``missing``, ``empty``, ``unreadable``, ``bad_schema``, ``no_source``, ``stopped`` or ``error``.
    """

    stage: Stage
    cause: str
    detail: str | None = None

    def __str__(self) -> str:
        return f"{self.cause} at {self.stage.label}" + (
            f" ({self.detail})" if self.detail else ""
        )


class BatchProgress(NamedTuple):
    """A batch's next stage to run (None if complete) and the required columns missing from its bronze data."""

    due: Stage | None
    missing_columns: list[str]


class LoadLog:
    """An append-only JSON Lines table with one row each time a batch starts, finishes or fails a stage."""

    def __init__(self, folder: Folder) -> None:
        self.folder = folder

    def read(self) -> DataFrame:
        """Return all log entries."""
        if not self.folder.exists():
            return create_small_df(self.folder.spark, [], _LOAD_LOG_SCHEMA)
        return self.folder.spark.read.schema(_LOAD_LOG_SCHEMA).json(self.folder.path)

    @contextmanager
    def attempt(self, stage: Stage, dates: Sequence[date]) -> Iterator[None]:
        """Mark a stage as started, invalidating it and all later stages for these dates. Log and re-raise any error."""
        self._append("started", {day: {"stage": stage.label} for day in dates})
        try:
            yield
        except Exception as error:
            summary = f"{type(error).__name__}: {error}".splitlines()[0]
            self.failed(dict.fromkeys(dates, Failure(stage, "error", summary)))
            raise

    def finished(
        self,
        stage: Stage,
        row_counts: Mapping[date, int],
        missing_columns: Mapping[date, Sequence[str]] | None = None,
    ) -> None:
        """Record that a stage has finished writing these batches."""
        missing_by_date = missing_columns or {}
        entries = {
            day: {
                "stage": stage.label,
                "row_count": row_count,
                "missing_columns": missing_by_date.get(day),
            }
            for day, row_count in row_counts.items()
        }
        self._append("finished", entries)

    def failed(self, failures: Mapping[date, Failure]) -> None:
        """Record batch failures and their causes."""
        self._append(
            "failed",
            {
                day: {**failure._asdict(), "stage": failure.stage.label}
                for day, failure in failures.items()
            },
        )

    def progress(self) -> dict[date, BatchProgress]:
        """Return the progress of each batch that has started loading.

        A rejected file modifies no tables, so a failed validation does not invalidate an earlier load.
        """
        missing_columns_col = col("missing_columns")
        latest_df = (
            self.read()
            .filter(col("stage") != Stage.VALIDATE.label)
            .groupBy(BATCH_COLUMN)
            .agg(
                max_by(struct("stage", "status"), "logged_at"),
                max_by(
                    missing_columns_col,
                    when(missing_columns_col.isNotNull(), col("logged_at")),
                ),
            )
        )
        progress_by_date = {}
        for day, (stage, status), missing_columns in latest_df.collect():
            next_stage = Stage[stage.upper()] + (status == "finished")
            progress_by_date[day] = BatchProgress(
                Stage(next_stage) if next_stage <= max(Stage) else None,
                missing_columns or [],
            )
        return progress_by_date

    def outcomes(self) -> DataFrame:
        """Return each batch's latest stage, status and failure details, plus the row count each stage last wrote."""

        def get_latest_row_count(stage: Stage) -> Column:
            is_stage_finished = (col("stage") == stage.label) & (
                col("status") == "finished"
            )
            return max_by("row_count", when(is_stage_finished, col("logged_at"))).alias(
                f"{stage.label}_rows"
            )

        latest_exprs = (
            max_by(name, "logged_at").alias(name)
            for name in ("stage", "status", "cause", "detail")
        )
        return (
            self.read()
            .groupBy(BATCH_COLUMN)
            .agg(
                *latest_exprs,
                *(get_latest_row_count(stage) for stage in _WRITING_STAGES),
            )
        )

    def _append(self, status: str, entries: Mapping[date, dict]) -> None:
        if not entries:
            return
        now = datetime.now(UTC)
        common_fields = {
            "status": status,
            "logged_at": now.isoformat(timespec="microseconds"),
        }
        lines = [
            json.dumps({BATCH_COLUMN: day.isoformat(), **entry, **common_fields})
            for day, entry in sorted(entries.items())
        ]
        self.folder.write_text(
            f"{now:%Y%m%dT%H%M%S%f}-{uuid4().hex[:8]}.json", "\n".join(lines) + "\n"
        )
