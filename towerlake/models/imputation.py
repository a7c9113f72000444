"""Imputation of missing signal strength in otherwise valid readings, so that their traffic can be retained."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    greatest,
    least,
    lit,
    log1p,
    percentile,
    regr_sxx,
    regr_sxy,
    try_divide,
    when,
)

from towerlake.functions.values import is_finite
from towerlake.operators import cleaning
from towerlake.operators.joins import SkewSafeLookup
from towerlake.schemas import BATCH_COLUMN
from towerlake.settings import DEFAULT_SETTINGS, Settings
from towerlake.sources.scratch import materialize

# A tower's baseline is a rolling median over this many batches, which tracks level shifts but is robust to one bad day.
LEVEL_WINDOW_BATCHES = 7


def estimate_signals(
    training: DataFrame, targets: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Add ``estimated_signal`` to the typed target rows without using their own signal values.

    The estimate is the tower's baseline at the row's batch plus a load effect, since a busy cell has a weaker signal.
    The load effect is a single network-wide slope, fitted within towers and batches. Unseen towers fall back to the
    network baseline.
    """
    signal, load = col("signal"), col("load")
    keys = ["tower_id", BATCH_COLUMN]
    observations = training.select(
        *keys, col("signal_strength").alias("signal"), _log_volume().alias("load")
    )
    tower_batch_stats = materialize(
        observations.unionByName(targets.select(*keys), allowMissingColumns=True)
        .groupBy(*keys)
        .agg(
            avg(signal).alias("signal"),
            avg(load).alias("load"),
            regr_sxy(signal, load).alias("together"),
            regr_sxx(signal, load).alias("spread"),
        )
    )
    network_stats = tower_batch_stats.agg(
        coalesce(try_divide(F.sum("together"), F.sum("spread")), lit(0.0)).alias(
            "slope"
        ),
        coalesce(
            avg(signal), lit((settings.min_signal + settings.max_signal) / 2)
        ).alias("signal"),
        coalesce(avg(load), lit(0.0)).alias("load"),
    ).first()

    def load_effect(log_volume: Column) -> Column:
        return coalesce(
            (log_volume - network_stats.load) * network_stats.slope, lit(0.0)
        )

    tower_window = Window.partitionBy("tower_id")
    rolling_window = tower_window.orderBy(BATCH_COLUMN).rowsBetween(
        1 - LEVEL_WINDOW_BATCHES, Window.currentRow
    )
    adjusted_signal = signal - load_effect(load)
    baseline = coalesce(
        percentile(adjusted_signal, 0.5).over(rolling_window),
        avg(adjusted_signal).over(tower_window),
        lit(network_stats.signal),
    )
    estimate = col("level") + load_effect(_log_volume())
    return (
        SkewSafeLookup(tower_batch_stats.select(*keys, baseline.alias("level")), keys)
        .join(targets, spread_by="source_order")
        .select(
            *targets.columns,
            least(
                greatest(estimate, lit(settings.min_signal)), lit(settings.max_signal)
            ).alias("estimated_signal"),
        )
    )


def impute_and_evaluate(
    bronze: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Impute missing signals (role ``missing``) and predict the latest batch's signals to measure the error.

    The latest batch's silver rows (role ``test``) are held out of training and include their ``actual_signal``.
    """
    is_latest_batch = col(BATCH_COLUMN) == lit(
        bronze.agg(F.max(BATCH_COLUMN)).first()[0]
    )
    is_imputable = (
        col("signal_strength").isNull()
        & col("tower_id").isNotNull()
        & col("timestamp").isNotNull()
        & cleaning.has_valid_volume()
    )
    imputable_rows = (
        cleaning.typed(bronze).filter(is_imputable).withColumn("role", lit("missing"))
    )
    test_rows = cleaning.silver_rows(
        bronze.filter(is_latest_batch), settings
    ).withColumn("role", lit("test"))
    columns = (
        "source_order",
        "role",
        "tower_id",
        BATCH_COLUMN,
        "signal_strength",
        "data_volume_mb",
    )
    targets = materialize(imputable_rows.unionByName(test_rows).select(*columns))
    return estimate_signals(
        cleaning.silver_rows(bronze.filter(~is_latest_batch), settings),
        targets,
        settings,
    ).select(
        "source_order",
        "role",
        "tower_id",
        "estimated_signal",
        col("signal_strength").alias("actual_signal"),
    )


def _log_volume() -> Column:
    volume = col("data_volume_mb")
    return when(is_finite(volume), log1p(volume))
