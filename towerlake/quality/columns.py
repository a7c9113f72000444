"""Column-level checks for bronze batches. They run on all rows, before filtering or deduplication."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    greatest,
    inline,
    isnull,
    length,
    lit,
    min_by,
    struct,
    try_divide,
    when,
)

from towerlake.functions import values
from towerlake.operators import cleaning
from towerlake.schemas import BATCH_COLUMN, NUMERIC_COLUMNS, REQUIRED_COLUMNS
from towerlake.settings import DEFAULT_SETTINGS, Settings


def null_counts() -> list[Column]:
    """Return a ``<column>_nulls`` aggregate over typed rows per required column. Unparseable values count as null."""
    return [count_if(isnull(name)).alias(f"{name}_nulls") for name in REQUIRED_COLUMNS]


def max_null_count() -> Column:
    """Return the largest of the `null_counts`. Only numeric columns are compared, as a missing region is not null."""
    return greatest(*(f"{name}_nulls" for name in NUMERIC_COLUMNS))


def null_pct(null_count: Column, row_count: Column) -> Column:
    """Return the null count as a percentage of the row count, or 0 if there are no rows."""
    return coalesce(try_divide(null_count * 100.0, row_count), lit(0.0))


def exceeds_null_threshold(
    null_count: Column, row_count: Column, settings: Settings = DEFAULT_SETTINGS
) -> Column:
    """True if the null rate is strictly above the threshold. Avoids division to prevent rounding at the boundary."""
    return null_count * 100 > row_count * settings.null_threshold_pct


def is_unreadable(name: str) -> Column:
    """True if the column has a raw value that cannot be cast to its type. Requires rows typed with ``keep_raw``."""
    return col(name).isNull() & ~values.is_missing(col("raw")[name])


def compute_null_rates(bronze_df: DataFrame) -> DataFrame:
    """Compute the null count and percentage after casting, per batch and required column."""
    return _compute_null_stats(bronze_df).drop("rows")


def check_null_rates(
    bronze_df: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the `compute_null_rates` output with a ``warn`` flag for columns above the threshold."""
    return (
        _compute_null_stats(bronze_df)
        .withColumn("warn", exceeds_null_threshold(col("nulls"), col("rows"), settings))
        .drop("rows")
    )


def check_type_conformance(bronze_df: DataFrame) -> DataFrame:
    """Count present and unparseable values per batch and numeric column, and report the first unparseable value."""

    def build_conformance_aggs(name: str) -> list[Column]:
        raw_value = col("raw")[name]
        return [
            count_if(~values.is_missing(raw_value)).alias("present_count"),
            count_if(is_unreadable(name)).alias("bad_count"),
            min_by(raw_value, when(is_unreadable(name), col("source_order"))).alias(
                "first_bad_value"
            ),
        ]

    typed_df = cleaning.typed(
        bronze_df.select(BATCH_COLUMN, "source_order", *NUMERIC_COLUMNS), keep_raw=True
    )
    return (
        typed_df.groupBy(BATCH_COLUMN)
        .agg(
            _struct_per_column(NUMERIC_COLUMNS, build_conformance_aggs).alias("columns")
        )
        .select(BATCH_COLUMN, inline("columns"))
    )


def profile_raw_text(bronze_df: DataFrame) -> DataFrame:
    """Profile raw strings per batch and required column: null count, distinct count, maximum length and mode."""
    value, frequency = col("value"), col("copies")
    most_frequent = F.min(
        when(value.isNotNull(), struct((-frequency).alias("rarity"), value))
    )
    return (
        bronze_df.unpivot(BATCH_COLUMN, list(REQUIRED_COLUMNS), "column_name", "value")
        .groupBy(BATCH_COLUMN, "column_name", "value")
        .agg(count("*").alias("copies"))
        .groupBy(BATCH_COLUMN, "column_name")
        .agg(
            F.sum(when(value.isNull(), frequency).otherwise(0)).alias("null_count"),
            count(value).alias("distinct_count"),
            F.max(length(value)).alias("max_length"),
            most_frequent["value"].alias("top_value"),
            coalesce(-most_frequent["rarity"], lit(0)).alias("top_count"),
        )
    )


def profile_region_spellings(bronze_df: DataFrame) -> DataFrame:
    """List each raw region spelling with its normalized value and its reading and tower counts."""
    spellings_df = (
        bronze_df.groupBy(coalesce("region", lit("")).alias("raw_region"))
        .agg(
            count("*").alias("readings"),
            count_distinct(values.to_whole(col("tower_id"))).alias("towers"),
            F.min(BATCH_COLUMN).alias("first_seen"),
            F.max(BATCH_COLUMN).alias("last_seen"),
        )
        .withColumn("region", values.to_region(col("raw_region")))
    )
    is_known = values.is_known_region(col("region")).alias("is_known")
    return spellings_df.select(
        "raw_region",
        "region",
        is_known,
        "readings",
        "towers",
        "first_seen",
        "last_seen",
    )


def _compute_null_stats(bronze_df: DataFrame) -> DataFrame:
    def build_null_rate_fields(name: str) -> list[Column]:
        null_count = col(f"{name}_nulls")
        return [
            null_count.alias("nulls"),
            null_pct(null_count, col("rows")).alias("pct"),
        ]

    counts_df = (
        cleaning.typed(bronze_df)
        .groupBy(BATCH_COLUMN)
        .agg(count("*").alias("rows"), *null_counts())
    )
    return counts_df.select(
        BATCH_COLUMN,
        inline(_struct_per_column(REQUIRED_COLUMNS, build_null_rate_fields)),
        "rows",
    )


def _struct_per_column(
    column_names: Sequence[str], build_fields: Callable[[str], list[Column]]
) -> Column:
    return array(
        *(
            struct(lit(name).alias("column_name"), *build_fields(name))
            for name in column_names
        )
    )
