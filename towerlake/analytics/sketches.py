"""Approximate non-additive metrics per day and region, computed from fixed-size sketches."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    date_add,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    percentile_approx,
    sequence,
    when,
)

from towerlake.operators import gold
from towerlake.operators.fences import SKETCH_ACCURACY
from towerlake.schemas import BATCH_COLUMN

# HyperLogLog with 2 ** 14 registers: at most 8 kB per sketch and a standard error under one percent.
_HLL_LG_CONFIG_K = 14


def tower_sketches(silver_df: DataFrame) -> DataFrame:
    """Return the ``readings`` count and a mergeable HLL sketch of ``towers`` per batch, event date and region."""
    return (
        gold.filter_dated_rows(silver_df)
        .groupBy(BATCH_COLUMN, "date", "region")
        .agg(
            count("*").alias("readings"),
            hll_sketch_agg("tower_id", _HLL_LG_CONFIG_K).alias("towers"),
        )
    )


def active_towers(sketches_df: DataFrame) -> DataFrame:
    """Return the reading count and approximate daily and trailing 7-day distinct towers per event date and region."""
    is_same_day = col("age") == 0
    return (
        sketches_df.withColumn("age", explode(sequence(lit(0), lit(6))))
        .groupBy(date_add("date", "age").alias("date"), "region")
        .agg(
            F.sum(when(is_same_day, col("readings"))).alias("readings"),
            _estimate_distinct(when(is_same_day, col("towers"))).alias("towers_day"),
            _estimate_distinct(col("towers")).alias("towers_7d"),
        )
        .filter(col("readings").isNotNull())
    )


def active_towers_between(
    sketches_df: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Estimate the distinct towers per region that reported between ``start_date`` and ``end_date``, inclusive."""
    in_range_df = sketches_df.filter(col("date").between(start_date, end_date))
    return in_range_df.groupBy("region").agg(
        _estimate_distinct(col("towers")).alias("towers")
    )


def signal_percentiles(silver_df: DataFrame) -> DataFrame:
    """Return approximate p05, p50 and p95 signal strength and p95 volume per event date and region."""
    percentiles = percentile_approx(
        "signal_strength", [0.05, 0.5, 0.95], SKETCH_ACCURACY
    )
    return (
        gold.filter_dated_rows(silver_df)
        .groupBy("date", "region")
        .agg(
            count("*").alias("readings"),
            *(
                percentiles[index].alias(name)
                for index, name in enumerate(("signal_p05", "signal_p50", "signal_p95"))
            ),
            percentile_approx("data_volume_mb", 0.95, SKETCH_ACCURACY).alias(
                "volume_p95"
            ),
        )
    )


def _estimate_distinct(sketch: Column) -> Column:
    return hll_sketch_estimate(hll_union_agg(sketch))
