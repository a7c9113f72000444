"""The tables that the pipeline reads and writes, stored under one root folder."""

from collections.abc import Iterator
from datetime import timedelta

from pyspark.sql import SparkSession

from towerlake import schemas
from towerlake.sources.folders import Folder
from towerlake.sources.load_log import LoadLog
from towerlake.sources.scratch import create_workspace
from towerlake.sources.silver import QuarantineTable, SilverTable
from towerlake.sources.tables import PartitionedTable
from towerlake.sources.versions import (
    DATA_DIR,
    RETENTION_PERIOD,
    MANIFESTS_DIR,
    VersionStore,
)

_LAYERS = ("bronze", "silver", "gold", "quality", "live")


class Lake:
    """Bronze (raw), silver (cleaned) and gold (aggregated) tables, plus their data quality tables.

    Every table is stored as Parquet, partitioned by ``processing_date``, and supports atomic partition overwrites.
    """

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.root = Folder(spark, root)
        self.bronze = self._table("bronze/network_metrics", schemas.BRONZE)
        self.silver = SilverTable(self.root / "silver/network_metrics")
        self.gold_hourly = self._table("gold/hourly_metrics", schemas.GOLD_HOURLY)
        self.gold_daily = self._table("gold/daily_summary", schemas.GOLD_DAILY)
        self.tower_sketches = self._table(
            "gold/tower_sketches", schemas.TOWER_SKETCHES_SCHEMA
        )
        self.quarantine = QuarantineTable(self.root / "quality/quarantine")
        self.quality_reports = self._table(
            "quality/reports", schemas.QUALITY_REPORT_SCHEMA
        )
        self.quality_metrics = self._table(
            "quality/metrics", schemas.QUALITY_METRICS_SCHEMA
        )
        self.load_checks = self._table(
            "quality/load_checks", schemas.LOAD_CHECKS_SCHEMA
        )
        self.gate_checks = self._table(
            "quality/gate_checks", schemas.GATE_CHECKS_SCHEMA
        )
        self.log = LoadLog(self.root / "load_log")

    @classmethod
    def fresh(cls, spark: SparkSession) -> "Lake":
        """Create an empty lake in the cluster's shared workspace. It is deleted when the application exits."""
        workspace = create_workspace(spark, "lake")
        workspace.remove_at_exit()
        return cls(spark, workspace.path)

    def unused(self, grace: timedelta = RETENTION_PERIOD) -> list[str]:
        """List the paths of superseded and partially written data across all tables; see `VersionStore.unused`."""
        return [path for store in self._all_versions() for path in store.unused(grace)]

    def remove_unused(self, grace: timedelta = RETENTION_PERIOD) -> list[str]:
        """Delete the `unused` data written by this process. Return the remaining paths for their owner to delete."""
        return [
            path
            for store in self._all_versions()
            for path in store.remove_unused(grace)
        ]

    def _all_versions(self) -> Iterator[VersionStore]:
        folders = [self.root / layer for layer in _LAYERS]
        for folder in folders:
            if folder.holds(MANIFESTS_DIR) or folder.holds(DATA_DIR):
                yield VersionStore(folder)
            else:
                subfolder_names = (
                    entry.name for entry in folder.entries() if entry.is_folder
                )
                folders.extend(
                    folder / name
                    for name in subfolder_names
                    if name.isidentifier() and not name.startswith("_")
                )

    def _table(self, name: str, ddl: str) -> PartitionedTable:
        return PartitionedTable(self.root / name, ddl)
