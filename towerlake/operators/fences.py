"""IQR outlier detection for data volumes. The upper fence is Q3 plus a multiple of the interquartile range."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, percentile_approx, when

from towerlake.operators import ranks
from towerlake.settings import DEFAULT_SETTINGS, Settings

# Accuracy for percentile_approx. The relative rank error is at most 1 / SKETCH_ACCURACY.
SKETCH_ACCURACY = 1_000


def compute_volume_fences(
    df: DataFrame,
    keys: Sequence[str],
    settings: Settings = DEFAULT_SETTINGS,
    column: str = "data_volume_mb",
) -> DataFrame:
    """Return ``value_count``, exact ``q1`` and ``q3``, and ``upper_fence`` for each group with non-null values."""
    ranked_df = ranks.rank_values(ranks.value_counts(df, keys, column), keys)
    return compute_fences_from_ranks(ranked_df, keys, settings)


def compute_fences_from_ranks(
    ranked_df: DataFrame, keys: Sequence[str], settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute the same result as `compute_volume_fences` from already ranked volumes."""
    quartiles_df = ranked_df.groupBy(*keys).agg(
        F.max("total").alias("value_count"),
        ranks.quantile(0.25).alias("q1"),
        ranks.quantile(0.75).alias("q3"),
    )
    return _with_upper_fence(quartiles_df, settings)


def estimate_volume_fences(
    df: DataFrame, keys: Sequence[str], settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Approximate `compute_volume_fences` in a single pass. Groups with no volumes are kept with null fences."""
    quartiles = percentile_approx("data_volume_mb", [0.25, 0.75], SKETCH_ACCURACY)
    estimates_df = df.groupBy(*keys).agg(
        count("data_volume_mb").alias("value_count"),
        quartiles[0].alias("q1"),
        quartiles[1].alias("q3"),
    )
    return _with_upper_fence(estimates_df, settings)


def anomaly_kind(value: Column, upper_fence: Column) -> Column:
    """Label an anomalous value as ``"null"``, ``"negative"`` or ``"high"``. Return null for a normal value."""
    return (
        when(value.isNull(), "null")
        .when(value < 0, "negative")
        .when(value > upper_fence, "high")
    )


def _with_upper_fence(quartiles_df: DataFrame, settings: Settings) -> DataFrame:
    return quartiles_df.withColumn(
        "upper_fence", col("q3") + (col("q3") - col("q1")) * settings.iqr_multiplier
    )
