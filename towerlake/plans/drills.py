"""A fault injection drill that shows what readers see during a failed reload on a given storage system."""

from collections.abc import Iterable
from contextlib import suppress
from datetime import date, timedelta
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from towerlake.errors import LoadError
from towerlake.plans.audits import compute_layer_totals
from towerlake.plans.daily_load import DailyLoad
from towerlake.schemas import BATCH_COLUMN
from towerlake.sources.lake import Lake
from towerlake.sources.scratch import materialize
from towerlake.sources.silver import SilverTable
from towerlake.sources.tables import StagedWrite, collect_batch_dates


class _InjectedFailure(LoadError):
    """The injected error, and the only one that the drill suppresses."""


class _FailingSilverTable(SilverTable):
    def publish(
        self,
        staged_write: StagedWrite,
        replacing: Iterable[date] = (),
        waiting: bool = False,
    ) -> None:
        raise _InjectedFailure(
            "stopped on purpose, with the new silver rows written but not published"
        )


def replace_after_failure(
    lake: Lake, initial_df: DataFrame, replacement_df: DataFrame
) -> DataFrame:
    """Load initial data into a scratch lake, fail a replacement load at the silver publish step, then resume it.

    Returns:
        The `compute_layer_totals` seen by an independent reader in each ``phase``: ``before`` both attempts, after the
        ``failed`` attempt, ``overlapping`` both, and ``after`` both attempts and the cleanup of unused files.
    """
    dates = collect_batch_dates(
        initial_df.select(BATCH_COLUMN).union(replacement_df.select(BATCH_COLUMN))
    )

    def read_totals(phase: str) -> DataFrame:
        return compute_layer_totals(Lake(lake.spark, lake.root.path), dates).select(
            lit(phase).alias("phase"), "*"
        )

    DailyLoad(lake).run_rows(initial_df)
    before_df = materialize(read_totals("before"))
    overlapping_df = read_totals("overlapping")

    failing_lake = Lake(lake.spark, lake.root.path)
    failing_lake.silver = _FailingSilverTable(lake.silver.folder)
    with suppress(_InjectedFailure):
        DailyLoad(failing_lake).run_rows(replacement_df)
    failed_df = materialize(read_totals("failed"))

    DailyLoad(lake).resume().raise_for_failures()
    overlapping_df = materialize(overlapping_df)
    lake.remove_unused(grace=timedelta(0))
    return reduce(
        DataFrame.union, [before_df, failed_df, overlapping_df, read_totals("after")]
    )
