"""Estimation of the traffic missing from hourly totals because towers did not report."""

import logging
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_except,
    array_max,
    array_min,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    inline,
    lit,
    sequence,
    sort_array,
    struct,
    try_divide,
    when,
)

from towerlake.functions import utc
from towerlake.functions.constants import constant_array
from towerlake.functions.values import is_finite
from towerlake.operators.history import History
from towerlake.sources.scratch import materialize

logger = logging.getLogger(__name__)

# Convergence tolerance on the relative error between each hour's fitted and reported volume.
TOLERANCE = 1e-10
# Newton steps group consecutive hours into at most this many blocks, which bounds the size of the Hessian.
STRETCHES = 768
# Maximum range of the log factors before they overflow or underflow a double.
_LOG_RANGE = 600


def missing_traffic(history: History) -> DataFrame:
    """Return the reported volume, silent tower count and estimated missing volume for each hour with readings.

    Traffic is modeled as a per-tower level times a per-hour factor. Both are estimated by iterative proportional
    fitting to match the reported total of every tower and every hour. A tower counts as silent only for gaps between
    its first and last reading.

    There is one factor per hour of the period. Given the factors, a tower's level depends only on its own row, so each
    iteration is one scan and one small aggregation. Iteration continues until the fit is within the tolerance.
    """
    first_hour = history.period.first_hour
    hours = col("hours")
    report_struct = struct(
        (col("epoch_hour") - first_hour).cast("int").alias("hour"), "data_volume_mb"
    )
    towers = materialize(
        history.spread(history.tower_hours(), "tower_id")
        .groupBy("tower_id")
        .agg(
            sort_array(collect_list(report_struct)).alias("reports"),
            F.sum(_finite_volume_or_zero()).alias("total"),
        )
    ).withColumn("hours", col("reports.hour"))
    reported = towers.select(inline("reports"))

    num_hours = history.period.end_hour - first_hour
    volumes = _sum_by_hour(reported, _finite_volume_or_zero(), num_hours)

    def sum_levels_by_hour(factors: np.ndarray) -> np.ndarray:
        reporting_levels = towers.withColumn("level", _tower_level(factors)).select(
            "level", explode(hours).alias("hour")
        )
        return _sum_by_hour(reporting_levels, col("level"), num_hours)

    def compute_coupling(
        factors: np.ndarray, hour_to_block: np.ndarray
    ) -> tuple[np.ndarray, int]:
        return (
            _compute_coupling_matrix(towers, factors, hour_to_block),
            towers.agg(F.max(array_max(hours) - hours[0])).first()[0] + 1,
        )

    factors = _fit_factors(volumes, sum_levels_by_hour, compute_coupling)
    silent_hours = array_except(sequence(array_min(hours), array_max(hours)), hours)
    silent_totals = (
        towers.withColumn("level", _tower_level(factors))
        .select("level", explode(silent_hours).alias("hour"))
        .groupBy("hour")
        .agg(count("*").alias("silent_towers"), F.sum("level").alias("level"))
    )
    reported_totals = reported.groupBy("hour").agg(
        F.sum("data_volume_mb").alias("reported_mb")
    )
    return (
        reported_totals.join(silent_totals, "hour", "left")
        .fillna(0, ["silent_towers", "level"])
        .select(
            utc.hour_start(col("hour").cast("bigint") + first_hour).alias("hour_start"),
            "reported_mb",
            "silent_towers",
            (col("level") * constant_array(factors)[col("hour")]).alias("missing_mb"),
        )
    )


def _finite_volume_or_zero() -> Column:
    volume = col("data_volume_mb")
    return when(is_finite(volume), volume).otherwise(0.0)


def _tower_level(factors: np.ndarray) -> Column:
    """Return a tower's level: its total volume divided by the sum of the factors for its reported hours."""
    factor_array = constant_array(factors)
    exposure = aggregate("hours", lit(0.0), lambda acc, hour: acc + factor_array[hour])
    return coalesce(try_divide("total", exposure), lit(0.0))


def _sum_by_hour(rows: DataFrame, value: Column, length: int) -> np.ndarray:
    sums = np.zeros(length)
    for hour, total in rows.groupBy("hour").agg(F.sum(value)).collect():
        sums[hour] = total
    return sums


def _compute_coupling_matrix(
    towers: DataFrame, factors: np.ndarray, hour_to_block: np.ndarray
) -> np.ndarray:
    """For each pair of distinct blocks, sum each tower's total volume times its fitted shares in the two blocks."""
    num_blocks = int(hour_to_block[-1]) + 1

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((num_blocks, num_blocks))
        for chunk in (
            batch[offset : offset + 1024]
            for batch in batches
            for offset in range(0, len(batch), 1024)
        ):
            hours = chunk["hours"].flatten().to_numpy()
            tower_indices = chunk["hours"].value_parent_indices().to_numpy()
            flat_indices = (
                tower_indices - tower_indices[0]
            ) * num_blocks + hour_to_block[hours]
            shares = np.bincount(
                flat_indices, factors[hours], len(chunk) * num_blocks
            ).reshape(-1, num_blocks)
            shares /= shares.sum(axis=1, keepdims=True)
            sums += (shares.T * chunk["total"].to_numpy()) @ shares
        rows, columns = np.nonzero(np.triu(sums, 1))
        yield pa.record_batch(
            {"cell": rows * num_blocks + columns, "weight": sums[rows, columns]}
        )

    partial_sums = (
        towers.filter("total > 0")
        .select("hours", "total")
        .mapInArrow(aggregate_partition, "cell bigint, weight double")
    )
    entries = (
        partial_sums.groupBy("cell").agg(F.sum("weight").alias("weight")).toArrow()
    )
    upper = np.bincount(
        entries["cell"].to_numpy(),
        entries["weight"].to_numpy(),
        num_blocks * num_blocks,
    ).reshape(num_blocks, num_blocks)
    return upper + upper.T


def _fit_factors(
    volumes: np.ndarray,
    sum_levels_by_hour: Callable[[np.ndarray], np.ndarray],
    compute_coupling: Callable[[np.ndarray, np.ndarray], tuple[np.ndarray, int]],
) -> np.ndarray:
    """Minimize a convex function of the log factors whose gradient is each hour's fitted minus reported volume.

    Proportional scaling always reduces the objective, and converges quickly if towers' reported hours overlap well.
    Once convergence slows, it alternates with damped Newton steps. If zeros rule out an exact fit, the error still
    drops below the tolerance as some factors diverge. The fit aborts only when they exceed the floating-point range.

    Args:
        compute_coupling: Returns the result of `_compute_coupling_matrix` and the longest span of any tower's
            readings, in hours.
    """
    has_traffic = volumes > 0
    hour_to_block = (
        np.arange(len(volumes)) * min(STRETCHES, len(volumes)) // max(len(volumes), 1)
    )
    factors = np.zeros_like(volumes)
    log_factors = np.log(volumes[has_traffic])
    prev_error = np.inf
    is_slow = False
    use_newton = False
    while has_traffic.any():
        factors[has_traffic] = np.exp(
            log_factors - (log_factors.max() + log_factors.min()) / 2
        )
        fitted = factors * sum_levels_by_hour(factors)
        step = np.log(volumes[has_traffic] / fitted[has_traffic])
        if (error := np.abs(step).max()) < TOLERANCE:
            break
        is_slow = is_slow or error > prev_error / 4
        if use_newton := is_slow and not use_newton:
            step = _newton_step(
                volumes - fitted,
                fitted,
                hour_to_block,
                *compute_coupling(factors, hour_to_block),
            )[has_traffic]
        log_factors = log_factors + step
        prev_error = error
        if not np.ptp(log_factors) < _LOG_RANGE:
            logger.warning(
                "no levels and factors reproduce the reported volumes; the misfit is %.1e",
                error,
            )
            break
    return factors


def _newton_step(
    residuals: np.ndarray,
    fitted: np.ndarray,
    hour_to_block: np.ndarray,
    weights: np.ndarray,
    span: int,
) -> np.ndarray:
    """Return a Newton step, damped by its largest range over ``span`` hours to ensure descent without a line search."""
    scale = np.sqrt(np.bincount(hour_to_block, fitted))
    scale[scale == 0] = 1
    # The ridge term only resolves the scale ambiguity between levels and factors.
    hessian = (np.diag(weights.sum(axis=1)) - weights) / np.outer(
        scale, scale
    ) + 1e-13 * np.eye(len(scale))
    step = (
        np.linalg.solve(hessian, np.bincount(hour_to_block, residuals) / scale) / scale
    )[hour_to_block]
    max_range = np.ptp(
        np.lib.stride_tricks.sliding_window_view(step, span), axis=1
    ).max()
    return step * (np.log1p(max_range) / max_range if max_range else 1)
