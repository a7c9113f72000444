"""Missing-column, null and outlier checks for caller-specified columns of any table."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    inline,
    isnan,
    lit,
    struct,
    when,
)

from towerlake.operators import fences
from towerlake.quality import columns
from towerlake.settings import DEFAULT_SETTINGS, Settings


@dataclass(frozen=True)
class TableCheck:
    """Data quality checks on a table's values as stored. Column names must match exactly, and NaN counts as null.

    Attributes:
        required: The columns that the table must have.
        null_columns: The columns to count nulls in. Defaults to the required columns.
        outlier_column: A numeric column in which nulls, negative values and values above the IQR fence are anomalies.
        settings: Provides the null threshold and the IQR multiplier.
    """

    table: DataFrame
    required: Sequence[str]
    null_columns: Sequence[str] | None = None
    outlier_column: str | None = None
    settings: Settings = DEFAULT_SETTINGS

    def missing_columns(self) -> list[str]:
        """Return the required columns that are missing from the table."""
        return [name for name in self.required if name not in self.table.columns]

    @cached_property
    def upper_fence(self) -> float | None:
        """The outlier column's upper IQR fence, from exact quartiles; None if the column is missing or all null."""
        if self.outlier_column not in self.table.columns:
            return None
        numeric_values = self._numbered.select(
            self._values(self.outlier_column).cast("double").alias("number")
        )
        return (
            fences.compute_volume_fences(numeric_values, [], self.settings, "number")
            .first()
            .upper_fence
        )

    def anomalies(self) -> DataFrame:
        """Return the anomalous rows with all their columns. The result is empty if `upper_fence` is None."""
        return self._numbered.filter(self._is_anomaly()).toDF(*self.table.columns)

    def report(self) -> DataFrame:
        """Return one row of metrics per checked column.

        The metrics are ``is_missing``, ``nulls``, ``null_pct``, ``warn``, ``upper_fence`` and ``anomalies``. A metric
        is null if it was not requested for the column, or cannot be computed because the column is missing.
        """
        null_check_columns = (
            self.required if self.null_columns is None else self.null_columns
        )
        column_names = dict.fromkeys(
            [*self.required, *null_check_columns, *filter(None, [self.outlier_column])]
        )

        def build_metrics(name: str) -> Column:
            is_present = name in self.table.columns
            null_count = (
                count_if(self._values(name).isNull())
                if is_present and name in null_check_columns
                else lit(None).cast("bigint")
            )
            is_outlier_column = is_present and name == self.outlier_column
            return struct(
                lit(name).alias("column_name"),
                lit(not is_present).alias("is_missing"),
                null_count.alias("nulls"),
                when(
                    null_count.isNotNull(), columns.null_pct(null_count, count("*"))
                ).alias("null_pct"),
                columns.exceeds_null_threshold(
                    null_count, count("*"), self.settings
                ).alias("warn"),
                lit(self.upper_fence if is_outlier_column else None)
                .cast("double")
                .alias("upper_fence"),
                when(lit(is_outlier_column), count_if(self._is_anomaly())).alias(
                    "anomalies"
                ),
            )

        return self._numbered.agg(
            array(*map(build_metrics, column_names)).alias("columns")
        ).select(inline("columns"))

    @cached_property
    def _numbered(self) -> DataFrame:
        """The table with positional column names, as Spark misresolves names that have dots or differ only in case."""
        return self.table.toDF(
            *(f"column_{index}" for index in range(len(self.table.columns)))
        )

    def _values(self, name: str) -> Column:
        index = self.table.columns.index(name)
        value = col(f"column_{index}")
        return (
            when(~isnan(value), value)
            if self.table.dtypes[index][1] in ("float", "double")
            else value
        )

    def _is_anomaly(self) -> Column:
        if self.upper_fence is None:
            return lit(False)
        return fences.anomaly_kind(
            self._values(self.outlier_column), lit(self.upper_fence)
        ).isNotNull()
