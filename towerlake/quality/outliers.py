"""Detect null, negative and unusually high volumes in each batch. Anomalies are reported but never removed."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, row_number, when

from towerlake.functions import values
from towerlake.operators import cleaning, fences, ranks
from towerlake.operators.joins import per_day
from towerlake.quality.batches import fill_missing_batches
from towerlake.schemas import BATCH_COLUMN
from towerlake.settings import DEFAULT_SETTINGS, Settings
from towerlake.sources.scratch import materialize, create_small_df

# Values within this tolerance above the fence are kept, so rounding errors cannot trigger another iteration.
TRIM_TOLERANCE_MB = 1e-6

_TRIM_STATE_SCHEMA = "processing_date date, kept_rows bigint"


def compute_batch_fences(
    bronze_df: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute exact volume quartiles and the outlier fence over all rows of each batch; null if it has no volumes."""
    fences_df = fences.compute_volume_fences(
        _select_typed_volumes(bronze_df), [BATCH_COLUMN], settings
    )
    return fill_missing_batches(fences_df, bronze_df).fillna({"value_count": 0})


def estimate_batch_fences(
    bronze_df: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Approximate `compute_batch_fences` using a fixed-size quantile sketch per batch."""
    return fences.estimate_volume_fences(
        _select_typed_volumes(bronze_df), [BATCH_COLUMN], settings
    )


def find_volume_anomalies(
    bronze_df: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return typed rows with a null, negative or high volume, with the anomaly ``kind`` and batch ``upper_fence``.

    A batch with no volumes has no fence and returns no rows.
    """
    return cleaning.typed(_find_raw_anomalies(bronze_df, settings))


def sample_anomalies(
    bronze_df: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the first `find_volume_anomalies` rows of each batch in file order, numbered by ``position``."""
    return cleaning.typed(
        _limit_per_batch(_find_raw_anomalies(bronze_df, settings), settings)
    )


def sample_typed_anomalies(
    typed_df: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Like `sample_anomalies`, but for rows that are already typed."""
    return _limit_per_batch(
        _filter_and_label_anomalies(
            typed_df, typed_df, col("data_volume_mb"), settings
        ),
        settings,
    )


def trim_to_fence(
    silver_df: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Trim volumes above each batch's fence, recomputing it until convergence, and return kept and removed totals.

    Volumes are ranked once. The remaining volumes are always the lowest ``kept_rows``, so that count is the only state
    an iteration needs.
    """
    spark = silver_df.sparkSession
    ranked_df = materialize(
        ranks.rank_values(
            ranks.value_counts(silver_df, [BATCH_COLUMN], "data_volume_mb"),
            [BATCH_COLUMN],
        )
    )
    remaining_counts = dict(
        ranked_df.select(BATCH_COLUMN, "total").distinct().collect()
    )
    iterations = dict.fromkeys(remaining_counts, 0)
    converged = []
    while remaining_counts:
        trim_results = _trim_once(
            ranked_df,
            create_small_df(spark, remaining_counts.items(), _TRIM_STATE_SCHEMA),
            settings,
        ).collect()
        for day, fence, kept_rows in trim_results:
            if kept_rows == remaining_counts.pop(day):
                converged.append((day, kept_rows, iterations[day], fence))
            else:
                remaining_counts[day] = kept_rows
                iterations[day] += 1

    results_df = create_small_df(
        spark, converged, f"{_TRIM_STATE_SCHEMA}, rounds int, final_fence double"
    )
    is_retained = col("below") < col("kept_rows")
    volume = col("value") * col("copies")
    return (
        ranked_df.join(per_day(results_df), BATCH_COLUMN)
        .groupBy(BATCH_COLUMN, "rounds", "final_fence", "kept_rows")
        .agg(
            F.sum(when(is_retained, volume).otherwise(0.0)).alias("kept_mb"),
            F.sum(when(~is_retained, col("copies")).otherwise(0)).alias("removed_rows"),
            F.sum(when(~is_retained, volume).otherwise(0.0)).alias("removed_mb"),
        )
    )


def _trim_once(
    ranked_df: DataFrame, state_df: DataFrame, settings: Settings
) -> DataFrame:
    """Compute the fence for each batch's remaining volumes and count the rows within it."""
    remaining_df = ranked_df.join(per_day(state_df), BATCH_COLUMN).filter(
        col("below") < col("kept_rows")
    )
    fences_df = fences.compute_fences_from_ranks(
        remaining_df.withColumn("total", col("kept_rows")), [BATCH_COLUMN], settings
    )
    exceeds_fence = col("value") > col("upper_fence") + TRIM_TOLERANCE_MB
    return (
        remaining_df.join(
            per_day(fences_df.select(BATCH_COLUMN, "upper_fence")), BATCH_COLUMN
        )
        .groupBy(BATCH_COLUMN, "upper_fence")
        .agg(F.sum(when(exceeds_fence, 0).otherwise(col("copies"))))
    )


def _find_raw_anomalies(bronze_df: DataFrame, settings: Settings) -> DataFrame:
    """Return anomalous rows as raw strings, since only the volume must be parsed to detect them."""
    with_volume_df = bronze_df.withColumn(
        "volume", values.to_double(col("data_volume_mb"))
    )
    return _filter_and_label_anomalies(
        with_volume_df, _select_typed_volumes(bronze_df), col("volume"), settings
    ).drop("volume")


def _filter_and_label_anomalies(
    df: DataFrame, volumes_df: DataFrame, volume: Column, settings: Settings
) -> DataFrame:
    fences_df = fences.compute_volume_fences(
        volumes_df, [BATCH_COLUMN], settings
    ).select(BATCH_COLUMN, "upper_fence")
    kind = fences.anomaly_kind(volume, col("upper_fence"))
    return (
        df.join(per_day(fences_df), BATCH_COLUMN)
        .withColumn("kind", kind)
        .filter(col("kind").isNotNull())
    )


def _limit_per_batch(anomalies_df: DataFrame, settings: Settings) -> DataFrame:
    """Keep the first anomalies per batch. The row number filter lets each task apply the limit before the shuffle."""
    position = row_number().over(
        Window.partitionBy(BATCH_COLUMN).orderBy("source_order")
    )
    return anomalies_df.withColumn("position", position).filter(
        col("position") <= settings.anomaly_sample_size
    )


def _select_typed_volumes(bronze_df: DataFrame) -> DataFrame:
    return cleaning.typed(bronze_df.select(BATCH_COLUMN, "data_volume_mb"))
