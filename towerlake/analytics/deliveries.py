"""Delivery diagnostics: late arrivals, duplicates, wrong epoch units, clock faults and changes in resent batches."""

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    datediff,
    lit,
    struct,
    timestamp_seconds,
    unix_date,
    when,
)

from towerlake.functions import utc
from towerlake.functions.constants import is_one_of
from towerlake.operators import cleaning, gold
from towerlake.operators.joins import broadcast_if_small
from towerlake.schemas import (
    BATCH_COLUMN,
    BATCH_KEY,
    READING_KEY,
    READING_VALUE_COLUMNS,
)
from towerlake.settings import DEFAULT_SETTINGS, Settings
from towerlake.sources.scratch import materialize
from towerlake.sources.tables import collect_batch_dates

# Epoch units that senders use by mistake, mapped to units per second. They are tried in this order.
EPOCH_UNITS = {"ms": 1_000, "us": 1_000_000}


def late_arrivals(silver_df: DataFrame) -> DataFrame:
    """Aggregate readings, towers, traffic and batch share by batch and delay. A negative delay means a fast clock."""
    delays_df = (
        gold.filter_dated_rows(silver_df)
        .groupBy(BATCH_COLUMN, datediff(BATCH_COLUMN, "date").alias("delay_days"))
        .agg(
            count("*").alias("readings"),
            count_distinct("tower_id").alias("towers"),
            F.sum("data_volume_mb").alias("data_volume_mb"),
        )
    )
    return delays_df.withColumn(
        "share",
        col("readings") / F.sum("readings").over(Window.partitionBy(BATCH_COLUMN)),
    )


def cross_batch_duplicates(silver_df: DataFrame) -> DataFrame:
    """Return readings duplicated across batches, whether their values conflict, and the volume overcounted in gold.

    Silver is deduplicated within each batch, so a window partition never has more rows than there are batches.
    """
    key_window = Window.partitionBy(*READING_KEY)
    reading_values = struct(*READING_VALUE_COLUMNS)
    is_superseded = col(BATCH_COLUMN) < col("last_batch")
    return (
        silver_df.withColumns(
            {
                "copies": count("*").over(key_window),
                "last_batch": F.max(BATCH_COLUMN).over(key_window),
            }
        )
        .filter(col("copies") > 1)
        .groupBy(*READING_KEY)
        .agg(
            count("*").alias("batches"),
            F.min(BATCH_COLUMN).alias("first_processing_date"),
            F.max(BATCH_COLUMN).alias("last_processing_date"),
            (F.min(reading_values) != F.max(reading_values)).alias("conflicting"),
            F.sum(when(is_superseded, col("data_volume_mb"))).alias("surplus_mb"),
        )
    )


def infer_epoch_unit(max_delay_days: int = 7) -> Column:
    """Return a struct of the first matching epoch ``unit`` and the timestamp in ``seconds``, or null if none matches.

    A unit matches if the converted timestamp falls on the batch date or up to ``max_delay_days`` before it.
    """
    batch_day = unix_date(BATCH_COLUMN).cast("bigint")
    start, end = (
        (batch_day + days) * utc.SECONDS_PER_DAY for days in (-max_delay_days, 1)
    )

    def try_unit(unit: str, units_per_second: int) -> Column:
        seconds = _floor_divide(col("timestamp"), units_per_second)
        is_in_range = (seconds >= start) & (seconds < end)
        return when(
            is_in_range, struct(lit(unit).alias("unit"), seconds.alias("seconds"))
        )

    return coalesce(
        *(
            try_unit(unit, units_per_second)
            for unit, units_per_second in EPOCH_UNITS.items()
        )
    )


def repair_epoch_units(silver_df: DataFrame, max_delay_days: int = 7) -> DataFrame:
    """Return the inferred epoch unit and the repaired time for each reading without an event time.

    ``already_present`` means the tower has a reading at that second, so adding the repaired one would double-count it.
    Only readings at the repaired timestamps are looked up in silver, and the scan is limited to their range.
    """
    repair = col("repair")
    join_keys = ["tower_id", "seconds"]
    undated_df = materialize(
        silver_df.filter(col("event_time").isNull()).select(
            *BATCH_KEY,
            "data_volume_mb",
            infer_epoch_unit(max_delay_days).alias("repair"),
        )
        # Fall back to the raw timestamp when no unit matches, to avoid skew from a tower's rows sharing a null join key.
        .withColumn("seconds", coalesce(repair["seconds"], "timestamp"))
    )
    min_seconds, max_seconds = undated_df.agg(
        F.min(repair["seconds"]), F.max(repair["seconds"])
    ).first()
    in_range_df = (
        silver_df.filter(col("timestamp").between(min_seconds, max_seconds))
        .select(*READING_KEY)
        .toDF(*join_keys)
    )
    existing_df = in_range_df.join(
        broadcast_if_small(undated_df.filter(repair.isNotNull()).select(*join_keys)),
        join_keys,
        "semi",
    ).distinct()
    return undated_df.join(
        existing_df.withColumn("stored", lit(True)), join_keys, "left"
    ).select(
        *BATCH_KEY,
        coalesce(repair["unit"], lit("unknown")).alias("unit"),
        timestamp_seconds(repair["seconds"]).alias("repaired_time"),
        (repair.isNotNull() & col("stored").isNotNull()).alias("already_present"),
        "data_volume_mb",
    )


def clock_faults(
    silver_df: DataFrame,
    max_delay_days: int = 7,
    min_readings: int = 6,
    min_share: float = 0.5,
) -> DataFrame:
    """Return towers with missing, future or stale event times, and flag those that need repair.

    Such readings are valid, but gold excludes them or assigns them to the wrong day. Nearly every tower sends one
    occasionally. A batch is a *bad batch* for a tower if it has at least ``min_readings`` of them and they are at least
    ``min_share`` of the tower's readings in it. ``fault`` is ``lasting`` for a tower with a bad batch, else ``stray``.
    """
    delay_days = datediff(BATCH_COLUMN, utc.utc_date(col("event_time")))
    fault_conditions = {
        "undated": delay_days.isNull(),
        "ahead": delay_days < 0,
        "reset": delay_days > max_delay_days,
    }
    batch_stats_df = silver_df.groupBy("tower_id", BATCH_COLUMN).agg(
        count("*").alias("readings"),
        *(
            count_if(condition).alias(name)
            for name, condition in fault_conditions.items()
        ),
        F.sum(
            when(reduce(or_, fault_conditions.values()), col("data_volume_mb"))
        ).alias("misplaced_mb"),
    )
    fault_count = sum(map(col, fault_conditions))
    is_bad_batch = (fault_count >= min_readings) & (
        fault_count >= min_share * col("readings")
    )
    return (
        batch_stats_df.groupBy("tower_id")
        .agg(
            *(
                F.sum(name).alias(name)
                for name in ("readings", *fault_conditions, "misplaced_mb")
            ),
            F.max(when(fault_count > 0, col(BATCH_COLUMN))).alias("last_faulty_batch"),
            (F.sum(fault_count) / F.sum("readings")).alias("faulty_share"),
            count_if(is_bad_batch).alias("bad_batches"),
        )
        .filter(col("last_faulty_batch").isNotNull())
        .withColumn("fault", when(col("bad_batches") > 0, "lasting").otherwise("stray"))
    )


def resend_diff(
    original_df: DataFrame, resent_df: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the clean readings that resent bronze rows would add, remove or change, with old and new values."""

    def clean_and_nest(df: DataFrame, name: str) -> DataFrame:
        return cleaning.silver_rows(df, settings).select(
            *BATCH_KEY, struct(*READING_VALUE_COLUMNS).alias(name)
        )

    replaced_df = original_df.filter(
        is_one_of(BATCH_COLUMN, collect_batch_dates(resent_df))
    )
    old, new = col("old"), col("new")
    change_type = (
        when(old.isNull(), "added").when(new.isNull(), "removed").otherwise("changed")
    )
    labels = {
        "region": "region",
        "signal_strength": "signal",
        "data_volume_mb": "volume_mb",
    }
    value_cols = [
        col(side)[name].alias(f"{side}_{label}")
        for name, label in labels.items()
        for side in ("old", "new")
    ]
    return (
        clean_and_nest(replaced_df, "old")
        .join(clean_and_nest(resent_df, "new"), list(BATCH_KEY), "full")
        .filter(~old.eqNullSafe(new))
        .select(*BATCH_KEY, change_type.alias("change"), *value_cols)
    )


def _floor_divide(dividend: Column, divisor: int) -> Column:
    """Floor-divide using integer arithmetic, which is exact for all 64-bit values, unlike division as doubles."""
    return call_function("div", dividend, lit(divisor)) - (dividend % divisor < 0).cast(
        "int"
    )
