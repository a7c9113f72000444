"""Joint signal and volume anomaly scoring by tower and hour of day."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    broadcast,
    coalesce,
    col,
    count,
    covar_pop,
    explode,
    expm1,
    greatest,
    least,
    lit,
    log1p,
    percentile_approx,
    sqrt,
    struct,
    var_pop,
    when,
)

from towerlake.functions import utc
from towerlake.operators.fences import SKETCH_ACCURACY
from towerlake.operators.history import History
from towerlake.operators.joins import SkewSafeLookup
from towerlake.schemas import BATCH_COLUMN
from towerlake.sources.scratch import materialize

# About 1 in 250,000 normal readings exceeds this score.
ANOMALY_THRESHOLD = 5.0
# Minimum readings per tower and hour of day to use a tower-specific model.
MIN_READINGS = 5
# Readings more than this many IQRs outside the quartiles of their tower and hour are excluded from training.
OUTLIER_IQR_MULTIPLIER = 3.0
# Noise variance added to every model, so that one fitted on a stuck sensor still tolerates some variation.
SIGNAL_NOISE = 0.25
LOAD_NOISE = 0.0025

# Sentinel hour for the all-day model, which scores readings without an event time.
_ALL_HOURS = -1
# Cap on the log volume to handle infinite values; roughly the log of the largest double.
_MAX_LOG_VOLUME = 700.0
_COVARIANCE_COLUMNS = ("signal_variance", "load_variance", "covariance")
_PARAMETER_COLUMNS = ("signal", "load", *_COVARIANCE_COLUMNS)
_SCORED_COLUMNS = (
    BATCH_COLUMN,
    "source_order",
    "tower_id",
    "timestamp",
    "signal_strength",
    "data_volume_mb",
)


def score_readings(history: History, silver: DataFrame) -> DataFrame:
    """Score new silver rows by their Mahalanobis distance from the tower's baseline for that hour of day.

    The two features are signal and *load* (log volume). They are correlated, so a pair can be anomalous even when
    neither value is on its own. ``basis`` is ``tower``, or ``network`` if the tower has insufficient history. The
    score is null if there is no history at all.
    """
    tower_models = materialize(_fit_tower_models(history))
    eligible_models = tower_models.filter(col("readings") >= MIN_READINGS)
    tower_params = eligible_models.select(
        "tower_id", "slot", struct(*_PARAMETER_COLUMNS).alias("own")
    )
    slot = coalesce(utc.utc_hour(col("event_time")), lit(_ALL_HOURS))
    rows = silver.select(*_SCORED_COLUMNS, slot.alias("slot"))
    model_lookup = SkewSafeLookup(tower_params, ["tower_id", "slot"])
    # A large lookup scans the rows twice, so materialize them to avoid a potentially expensive recomputation.
    rows = model_lookup.join(
        rows if model_lookup.is_small else materialize(rows),
        spread_by="timestamp",
        how="left",
    )
    # Safe to broadcast: there is only one network model per hour of day.
    rows = rows.join(broadcast(_fit_network_models(tower_models)), "slot", "left")

    model = coalesce("own", "network")
    return rows.select(
        *_SCORED_COLUMNS,
        model["signal"].alias("expected_signal"),
        expm1(model["load"]).alias("expected_volume_mb"),
        when(col("own").isNotNull(), "tower").otherwise("network").alias("basis"),
        _mahalanobis_distance(model).alias("score"),
    ).withColumn("is_anomaly", col("score") > ANOMALY_THRESHOLD)


def _log_volume() -> Column:
    return least(log1p("data_volume_mb"), lit(_MAX_LOG_VOLUME))


def _mahalanobis_distance(model: Column) -> Column:
    signal_diff = col("signal_strength") - model["signal"]
    load_diff = _log_volume() - model["load"]
    signal_variance = model["signal_variance"] + SIGNAL_NOISE
    load_variance = model["load_variance"] + LOAD_NOISE
    slope = model["covariance"] / load_variance
    residual = signal_diff - slope * load_diff
    return sqrt(
        load_diff * load_diff / load_variance
        + residual * residual / (signal_variance - slope * model["covariance"])
    )


def _fit_tower_models(history: History) -> DataFrame:
    """Fit mean signal and load per tower and hour of day, with the covariance pooled across the tower's hours."""
    readings = history.readings.select(
        "tower_id",
        utc.hour_of_day(col("epoch_hour")).alias("hour"),
        col("signal_strength").alias("signal"),
        _log_volume().alias("load"),
    )
    slot_stats = (
        history.spread(readings, "tower_id", "hour")
        .select("*", _quartiles("signal"), _quartiles("load"))
        .filter(_is_inlier("signal") & _is_inlier("load"))
        .withColumn("slot", explode(array("hour", lit(_ALL_HOURS))))
        .groupBy("tower_id", "slot")
        .agg(count("*").alias("readings"), *_moment_aggregates())
    )
    pool_window = Window.partitionBy("tower_id", col("slot") == _ALL_HOURS)
    degrees_of_freedom = greatest(F.sum(col("readings") - 1).over(pool_window), lit(1))
    pooled = {
        name: F.sum(col(name) * col("readings")).over(pool_window) / degrees_of_freedom
        for name in _COVARIANCE_COLUMNS
    }
    return slot_stats.withColumns(pooled)


def _fit_network_models(tower_models: DataFrame) -> DataFrame:
    """Fit fallback models for unknown towers, summing the between-tower and within-tower covariance."""
    components = tower_models.groupBy("slot").agg(
        *_moment_aggregates(),
        *(avg(name).alias(f"within_{name}") for name in _COVARIANCE_COLUMNS),
    )
    combined = components.withColumns(
        {name: col(name) + col(f"within_{name}") for name in _COVARIANCE_COLUMNS}
    )
    return combined.select("slot", struct(*_PARAMETER_COLUMNS).alias("network"))


def _moment_aggregates() -> list[Column]:
    return [
        avg("signal").alias("signal"),
        avg("load").alias("load"),
        var_pop("signal").alias("signal_variance"),
        var_pop("load").alias("load_variance"),
        covar_pop("signal", "load").alias("covariance"),
    ]


def _quartiles(name: str) -> Column:
    """Approximate Q1 and Q3 per tower and hour of day. Window size is bounded: towers report at most once a second."""
    quartiles = percentile_approx(name, [0.25, 0.75], SKETCH_ACCURACY)
    return quartiles.over(Window.partitionBy("tower_id", "hour")).alias(
        f"{name}_quartiles"
    )


def _is_inlier(name: str) -> Column:
    q1 = col(f"{name}_quartiles")[0]
    q3 = col(f"{name}_quartiles")[1]
    margin = (q3 - q1) * OUTLIER_IQR_MULTIPLIER
    return col(name).between(q1 - margin, q3 + margin)
