"""Exceptions raised when a load fails."""

from collections.abc import Iterable, Mapping, Sequence
from datetime import date


class LoadError(RuntimeError):
    """Raised when a load or one of its stages fails."""


class MissingBatchError(LoadError):
    """Raised when requested batches are missing from a stage's input table."""

    def __init__(self, table: str, dates: Iterable[date]) -> None:
        self.dates = sorted(dates)
        super().__init__(
            f"{table} holds no batch for {', '.join(map(str, self.dates))}"
        )


class MissingColumnsError(LoadError):
    """Raised when input batches are missing required columns."""

    def __init__(self, missing_by_date: Mapping[date, Sequence[str]]) -> None:
        self.missing = dict(missing_by_date)
        super().__init__(
            "; ".join(
                f"{day} lacks {', '.join(columns)}"
                for day, columns in sorted(missing_by_date.items())
            )
        )


class UnreadableFileError(LoadError):
    """Raised when an input file cannot be read as CSV. The message gives the reason."""


class ConflictError(LoadError):
    """Raised when another writer modified the table concurrently. Nothing was committed, so it is safe to retry."""

    def __init__(self, table: str) -> None:
        super().__init__(f"{table} was changed by another writer")
