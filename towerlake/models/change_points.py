"""Change point detection on each tower's signal history."""

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    avg,
    col,
    collect_list,
    count,
    inline,
    median,
    pandas_udf,
    sort_array,
    struct,
)

from towerlake.operators.history import History


def segment_signal_levels(
    history: History, penalty: float = 50.0, min_days: int = 3
) -> DataFrame:
    """Segment each tower's daily median signal, minimizing the squared error plus ``penalty`` per segment.

    Spark first aggregates to one median per tower and day, so the search runs on a short array per tower.
    """
    series = (
        history.readings.groupBy("tower_id", "date")
        .agg(median("signal_strength").alias("signal"))
        .groupBy("tower_id")
        .agg(sort_array(collect_list(struct("date", "signal"))).alias("days"))
        .withColumn(
            "segment", _make_segmentation_udf(penalty, min_days)(col("days.signal"))
        )
    )
    return (
        series.select("tower_id", inline(arrays_zip("days", "segment")))
        .groupBy("tower_id", "segment")
        .agg(
            F.min("days.date").alias("first_date"),
            F.max("days.date").alias("last_date"),
            count("*").cast("int").alias("days"),
            avg("days.signal").alias("level"),
        )
    )


def _make_segmentation_udf(penalty: float, min_days: int) -> Callable[[Column], Column]:
    """Build a pandas UDF that labels each value in a series with its segment number.

    Uses optimal partitioning (Jackson et al., 2005), vectorized across series of equal length. The UDF references
    nothing else in this package, so executors do not need the package installed.
    """

    def label_segments(values: np.ndarray) -> np.ndarray:
        num_series, length = values.shape
        centered = np.pad(values - values.mean(axis=1, keepdims=True), ((0, 0), (1, 0)))
        sums = centered.cumsum(axis=1)
        sq_sums = (centered**2).cumsum(axis=1)
        cost = np.full((num_series, length + 1), np.inf)
        cost[:, 0] = 0.0
        last_start = np.zeros((num_series, length + 1), dtype=int)
        for end in range(min_days, length + 1):
            starts = np.arange(end - min_days + 1)
            errors = (
                sq_sums[:, [end]]
                - sq_sums[:, starts]
                - (sums[:, [end]] - sums[:, starts]) ** 2 / (end - starts)
            )
            candidate_costs = cost[:, starts] + errors + penalty
            last_start[:, end], cost[:, end] = candidate_costs.argmin(
                axis=1
            ), candidate_costs.min(axis=1)

        start_flags = np.zeros((num_series, length), dtype=np.int32)
        series_indices = np.arange(num_series)
        position = np.full(num_series, length)
        while position.any():
            position = last_start[series_indices, position]
            start_flags[series_indices, position] = 1
        return start_flags.cumsum(axis=1, dtype=np.int32)

    @pandas_udf("array<int>")
    def segment_series(series: pd.Series) -> pd.Series:
        results = [None] * len(series)
        for indices in series.groupby(series.map(len)).indices.values():
            for index, labels in zip(
                indices,
                label_segments(np.stack(series.iloc[indices].to_list())),
                strict=True,
            ):
                results[index] = labels
        return pd.Series(results)

    return segment_series
