"""The data quality report stored with every silver batch."""

from collections.abc import Mapping, Sequence
from datetime import date, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_sort,
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    lit,
    map_from_arrays,
    size,
    struct,
    when,
)

from towerlake.functions import utc
from towerlake.operators import cleaning
from towerlake.quality import batches, columns, outliers
from towerlake.schemas import (
    BATCH_COLUMN,
    NUMERIC_COLUMNS,
    READING_KEY,
    REQUIRED_COLUMNS,
)
from towerlake.settings import DEFAULT_SETTINGS, Settings
from towerlake.sources.scratch import create_small_df

# The fields of a sampled anomaly.
_SAMPLE_COLUMNS = (
    "source_order",
    *REQUIRED_COLUMNS,
    "event_time",
    "date",
    "hour",
    "extra_columns",
    "source_file",
    "ingestion_timestamp",
)


def build_quality_report(
    validated: DataFrame,
    missing_columns: Mapping[date, Sequence[str]],
    settings: Settings = DEFAULT_SETTINGS,
    now: datetime | None = None,
) -> DataFrame:
    """Return one row per batch with row counts, null rates, invalid value counts, freshness and sampled anomalies.

    Metrics are computed before filtering, and the sample holds the batch's first volume anomalies. A batch that is
    missing required columns cannot be cleaned, so it only reports ``missing_columns`` and ``initial_count``.

    Args:
        validated: The materialized output of `RowValidation.rows`, with all rows of the batches.
        missing_columns: The missing required columns of every batch to report on, including empty batches.
    """
    counts = validated.groupBy(BATCH_COLUMN).agg(
        *_profile_aggregates(settings),
        count("reason").alias("removed_count"),
        count_if(col("reason") == "duplicate").alias("duplicate_count"),
    )
    return _assemble_report(
        counts,
        outliers.sample_typed_anomalies(validated, settings),
        missing_columns,
        now,
    )


def build_bronze_report(
    bronze: DataFrame,
    missing_columns: Mapping[date, Sequence[str]],
    settings: Settings = DEFAULT_SETTINGS,
    now: datetime | None = None,
) -> DataFrame:
    """Build the same report as `build_quality_report` directly from bronze, without cleaning it.

    No rows are materialized, and only keys and counts are shuffled. The duplicate count is derived from the number of
    distinct readings, without identifying the duplicate rows.
    """
    is_valid = cleaning.is_valid(settings)
    distinct_count = count_distinct(
        *(when(is_valid, col(name)) for name in READING_KEY)
    )
    counts = (
        cleaning.typed(bronze, keep_raw=True)
        .groupBy(BATCH_COLUMN)
        .agg(
            *_profile_aggregates(settings),
            (count("*") - distinct_count).alias("removed_count"),
            (count_if(is_valid) - distinct_count).alias("duplicate_count"),
        )
    )
    return _assemble_report(
        counts, outliers.sample_anomalies(bronze, settings), missing_columns, now
    )


def summarize_reports(reports: DataFrame) -> DataFrame:
    """Flatten stored reports into counts, identifying each sampled anomaly by its ``source_order``."""
    return reports.select(
        BATCH_COLUMN,
        "initial_count",
        "final_count",
        "removed_count",
        col("null_rates.tower_id.nulls").alias("tower_id_nulls"),
        col("null_rates.region.nulls").alias("region_nulls"),
        col("null_rates.timestamp.nulls").alias("timestamp_nulls"),
        col("null_rates.signal_strength.nulls").alias("signal_nulls"),
        col("null_rates.data_volume_mb.nulls").alias("volume_nulls"),
        "signal_out_of_range_count",
        col("anomalies_sample.source_order").alias("anomalies_sample"),
    )


def _profile_aggregates(settings: Settings) -> list[Column]:
    return [
        count("*").alias("initial_count"),
        F.sum(
            sum(columns.is_unreadable(name).cast("int") for name in NUMERIC_COLUMNS)
        ).alias("bad_type_count"),
        batches.out_of_range_signal_count(settings),
        *columns.null_counts(),
        batches.lag_days().alias("lag_days"),
    ]


def _assemble_report(
    counts: DataFrame,
    anomalies: DataFrame,
    missing_columns: Mapping[date, Sequence[str]],
    now: datetime | None,
) -> DataFrame:
    all_batches = create_small_df(
        counts.sparkSession,
        missing_columns.items(),
        f"{BATCH_COLUMN} date, missing_columns array<string>",
    )
    samples = anomalies.groupBy(BATCH_COLUMN).agg(
        collect_list(struct(*_SAMPLE_COLUMNS)).alias("anomalies_sample")
    )
    count_columns = [
        name for name in counts.columns if name not in (BATCH_COLUMN, "lag_days")
    ]
    report = (
        all_batches.join(counts, BATCH_COLUMN, "left")
        .fillna(0, count_columns)
        .join(samples, BATCH_COLUMN, "left")
    )

    metrics = {
        "final_count": col("initial_count") - col("removed_count"),
        "removed_count": col("removed_count"),
        "duplicate_count": col("duplicate_count"),
        "bad_type_count": col("bad_type_count"),
        "lag_days": col("lag_days"),
        "null_rates": _null_rate_map(),
        "signal_out_of_range_count": col("signal_out_of_range_count"),
        "anomalies_sample": coalesce(
            array_sort("anomalies_sample", _compare_source_order), array()
        ),
    }
    has_required_columns = size("missing_columns") == 0
    return report.select(
        BATCH_COLUMN,
        "missing_columns",
        "initial_count",
        *(
            when(has_required_columns, metric).alias(name)
            for name, metric in metrics.items()
        ),
        utc.write_timestamp(now).alias("created_at"),
    )


def _compare_source_order(one: Column, other: Column) -> Column:
    return when(one["source_order"] < other["source_order"], -1).otherwise(1)


def _null_rate_map() -> Column:
    def build_rate_struct(null_count: Column) -> Column:
        return struct(
            null_count.alias("nulls"),
            columns.null_pct(null_count, col("initial_count")).alias("pct"),
        )

    rates = array(
        *(build_rate_struct(col(f"{name}_nulls")) for name in REQUIRED_COLUMNS)
    )
    return map_from_arrays(lit(list(REQUIRED_COLUMNS)), rates)
