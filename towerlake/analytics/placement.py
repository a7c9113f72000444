"""Tower-to-region assignments over time, derived from each tower's readings."""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import coalesce, col, first, last, max_by, min_by, when

from towerlake.functions.values import is_known_region
from towerlake.operators import runs
from towerlake.operators.history import History, tower_day_window


def region_history(history: History) -> DataFrame:
    """Return each tower's known regions as SCD Type 2 rows, each valid from its first reading until the next starts."""
    known_region_df = history.readings.filter(is_known_region(col("region")))
    return runs.find_equal_value_runs(
        known_region_df, ["region"], size=history.size
    ).select(
        "tower_id",
        col("run").cast("int").alias("version"),
        "region",
        col("first_time").alias("valid_from"),
        col("next_time").alias("valid_to"),
        "readings",
    )


def repair_regions(history: History, *carried: str) -> DataFrame:
    """Forward-fill unknown regions from the tower's last known region, falling back to its first known region.

    Values are filled within each day, then across days using one summary row per tower and day.

    Args:
        carried: Additional reading columns to pass through to the result.
    """
    known_region = when(is_known_region(col("region")), col("region"))
    known_at = when(known_region.isNotNull(), col("timestamp"))

    tower_window = Window.partitionBy("tower_id").orderBy("date")
    prior_days_window = tower_window.rowsBetween(Window.unboundedPreceding, -1)
    all_days_window = tower_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    fallback_regions_df = (
        history.readings.groupBy("tower_id", "date")
        .agg(
            min_by(known_region, known_at).alias("opening"),
            max_by(known_region, known_at).alias("closing"),
        )
        .select(
            "tower_id",
            "date",
            last("closing", ignorenulls=True)
            .over(prior_days_window)
            .alias("before_today"),
            first("opening", ignorenulls=True)
            .over(all_days_window)
            .alias("first_ever"),
        )
    )

    same_day_region = last(known_region, ignorenulls=True).over(
        tower_day_window().orderBy("timestamp")
    )
    forward_fill = coalesce("today", "before_today")
    backward_fill = col("first_ever")
    basis = (
        when(forward_fill.isNotNull(), "earlier")
        .when(backward_fill.isNotNull(), "later")
        .otherwise("none")
    )
    return (
        history.readings.withColumn("today", same_day_region)
        .filter(known_region.isNull())
        .join(fallback_regions_df, ["tower_id", "date"])
        .withColumns(
            {"repaired_region": coalesce(forward_fill, backward_fill), "basis": basis}
        )
        .select("tower_id", "timestamp", "region", "repaired_region", "basis", *carried)
    )
