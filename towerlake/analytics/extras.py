"""Traffic and signal metrics grouped by an optional source column, such as tower firmware or vendor."""

from collections.abc import Iterable
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_distinct, when

from towerlake.functions import values
from towerlake.schemas import BATCH_COLUMN
from towerlake.sources.silver import SilverTable

MISSING_VALUE_LABEL = "NONE"


def breakdown_by_extra_column(
    silver: SilverTable, column_name: str, dates: Iterable[date] | None = None
) -> DataFrame:
    """Aggregate volume, mean signal, readings and distinct towers by batch, event date, region and an extra column.

    Values are compared as raw strings. Missing values become `MISSING_VALUE_LABEL`, even when some or all files lack
    the column, so the metrics always reconcile with daily gold. No other extra column is read.

    Args:
        column_name: The column name exactly as it appears in the file headers. The result uses its silver column name,
            with a trailing underscore if that collides with a metric name.
    """
    metrics = {
        "total_data_volume_mb": F.sum("data_volume_mb"),
        "avg_signal_strength": avg("signal_strength"),
        "readings": count("*"),
        "towers": count_distinct("tower_id"),
    }
    raw_value = silver.extra(column_name)
    silver_name = silver.column_for(column_name)
    value = (
        when(values.is_missing(raw_value), MISSING_VALUE_LABEL)
        .otherwise(raw_value)
        .alias(silver_name + "_" * (silver_name in metrics))
    )
    grouped = (
        silver.read(dates)
        .filter(col("event_time").isNotNull())
        .groupBy(BATCH_COLUMN, "date", "region", value)
    )
    return grouped.agg(*(metric.alias(name) for name, metric in metrics.items()))
