"""Compare published daily traffic per region with totals restated after correcting all known data issues."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, unix_seconds

from towerlake.analytics import deliveries, placement
from towerlake.functions import utc
from towerlake.functions.values import is_known_region
from towerlake.operators.history import History, Period
from towerlake.plans.daily_load import days_between
from towerlake.schemas import MISSING_REGION
from towerlake.sources.lake import Lake
from towerlake.sources.tables import PartitionedTable

SCHEMA = """
    date date, region string, published_records bigint, published_mb double, restated_records bigint, restated_mb double
"""


def write_restatement(lake: Lake, silver_df: DataFrame) -> DataFrame:
    """Overwrite the restatement table from the given silver rows and return it. Silver is not modified."""
    period = Period.of(silver_df)
    table = PartitionedTable(lake.root / "gold/restatement", SCHEMA, "date")
    published_df = silver_df.filter(period.contains(col("event_time"))).withColumn(
        "date", utc.utc_date(col("event_time"))
    )
    totals_df = _aggregate_daily_totals(published_df, "published").join(
        _aggregate_daily_totals(apply_corrections(silver_df, period), "restated"),
        ["date", "region"],
        "full",
    )
    table.replace(
        totals_df.fillna(0),
        {*days_between(period.first_day, period.last_day), *table.partitions()},
    )
    return table.read()


def apply_corrections(silver_df: DataFrame, period: Period) -> DataFrame:
    """Return the ``date``, ``region`` and volume of each reading in the period after three corrections.

    First, normalize timestamps to epoch seconds. Then deduplicate by tower and time, preferring the latest batch and
    then the lowest stored timestamp. Finally, fill unknown regions from the tower's nearest reading with a known
    region, preferring an earlier reading to a later one.
    """
    epoch_seconds = coalesce(
        unix_seconds("event_time"), deliveries.infer_epoch_unit()["seconds"]
    )
    normalized_df = silver_df.withColumns(
        {"sent": col("timestamp"), "timestamp": epoch_seconds}
    )
    history = History.settle(
        normalized_df.withColumn("event_time", utc.to_event_time(col("timestamp"))),
        period,
        ["sent"],
    )
    region_repairs_df = placement.repair_regions(history, "date", "data_volume_mb")
    columns = ["date", "region", "data_volume_mb"]
    imputed_df = region_repairs_df.withColumn(
        "region", coalesce("repaired_region", lit(MISSING_REGION))
    ).select(columns)
    return (
        history.readings.filter(is_known_region(col("region")))
        .select(columns)
        .unionByName(imputed_df)
    )


def _aggregate_daily_totals(readings_df: DataFrame, prefix: str) -> DataFrame:
    return readings_df.groupBy("date", "region").agg(
        count("*").alias(f"{prefix}_records"),
        F.sum("data_volume_mb").alias(f"{prefix}_mb"),
    )
