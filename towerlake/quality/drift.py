"""Measure distribution drift between new batches and a historical baseline, which range checks alone would miss."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, lit, try_divide

from towerlake.operators import ranks
from towerlake.schemas import BATCH_COLUMN


def compute_signal_drift(silver_df: DataFrame, baseline_df: DataFrame) -> DataFrame:
    """Compute each batch's reading count, mean signal and Kolmogorov-Smirnov distance from the baseline signals.

    Only the baseline ECDF changes between consecutive batch values, so the largest difference occurs at or just below
    one of those values. The baseline is therefore ranked once, with the batch values added at zero weight, instead of
    being cross joined with every batch.
    """
    batch_ranks_df = ranks.rank_values(
        ranks.value_counts(silver_df, [BATCH_COLUMN], "signal_strength"), [BATCH_COLUMN]
    )
    eval_points_df = batch_ranks_df.select("value", lit(0).alias("copies"))
    weighted_values_df = baseline_df.select(
        col("signal_strength").alias("value"), lit(1).alias("copies")
    ).unionByName(eval_points_df)
    baseline_ecdf_df = ranks.rank_values(
        weighted_values_df.groupBy("value").agg(F.sum("copies").alias("copies")), []
    )
    baseline_ecdf_df = baseline_ecdf_df.select(
        "value",
        _ecdf_exclusive().alias("usual_below"),
        _ecdf_inclusive().alias("usual_up_to"),
    )

    ecdf_diff = greatest(
        F.abs(_ecdf_exclusive() - col("usual_below")),
        F.abs(_ecdf_inclusive() - col("usual_up_to")),
    )
    return (
        batch_ranks_df.join(baseline_ecdf_df, "value")
        .groupBy(BATCH_COLUMN)
        .agg(
            F.sum("copies").alias("readings"),
            (F.sum(col("value") * col("copies")) / F.sum("copies")).alias(
                "avg_signal_strength"
            ),
            F.max(ecdf_diff).alias("distance"),
        )
    )


def _ecdf_exclusive() -> Column:
    return try_divide("below", "total")


def _ecdf_inclusive() -> Column:
    return try_divide(col("below") + col("copies"), "total")
