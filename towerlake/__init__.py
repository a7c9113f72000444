"""Spark jobs that turn daily files of cell-tower readings into clean tables, quality reports and traffic metrics."""

from towerlake.errors import (
    ConflictError,
    LoadError,
    MissingBatchError,
    MissingColumnsError,
)
from towerlake.settings import Settings
from towerlake.sources.lake import Lake
from towerlake.sources.landing import Landing
from towerlake.sources.load_log import Failure, Stage

__all__ = [
    "ConflictError",
    "Failure",
    "Lake",
    "Landing",
    "LoadError",
    "MissingBatchError",
    "MissingColumnsError",
    "Settings",
    "Stage",
]
