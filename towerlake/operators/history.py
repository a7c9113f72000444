"""Event-time history of silver readings, deduplicated across batches to the latest version of each."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    desc,
    isnotnull,
    lag,
    lit,
    struct,
    timestamp_seconds,
)

from towerlake import tasks
from towerlake.functions import utc
from towerlake.schemas import BATCH_COLUMN, READING_KEY, READING_VALUE_COLUMNS

_EPOCH = date(1970, 1, 1)


@dataclass(frozen=True)
class Period:
    """An inclusive range of UTC dates."""

    first_day: date
    last_day: date

    @classmethod
    def of(cls, silver_df: DataFrame) -> "Period":
        """Return the period from the first to the last processing date, or an empty period if there are no rows."""
        min_date, max_date = silver_df.agg(
            F.min(BATCH_COLUMN), F.max(BATCH_COLUMN)
        ).first()
        return (
            cls(min_date, max_date) if min_date else cls(_EPOCH, _EPOCH - timedelta(1))
        )

    @property
    def first_hour(self) -> int:
        """The first epoch hour of the period."""
        return (self.first_day - _EPOCH).days * utc.HOURS_PER_DAY

    @property
    def end_hour(self) -> int:
        """The first epoch hour after the period."""
        return ((self.last_day - _EPOCH).days + 1) * utc.HOURS_PER_DAY

    def last(self, days: int) -> "Period":
        """Return a period of ``days`` days ending on this period's last day."""
        return Period(self.last_day - timedelta(days - 1), self.last_day)

    def contains(self, timestamp: Column) -> Column:
        """Check whether a timestamp is in the period. Constant bounds allow Parquet predicate pushdown."""
        start, end = (
            utc.hour_start(lit(hour).cast("bigint"))
            for hour in (self.first_hour, self.end_hour)
        )
        return (timestamp >= start) & (timestamp < end)


@dataclass(frozen=True)
class History:
    """The deduplicated readings of a period, used as input to all time series analyses.

    Readings are shuffled once, by tower and day. A tower has at most one reading per second, so group size is
    bounded regardless of input volume, and grouping by tower and ``date`` needs no further shuffle.
    The partition count scales with the number of readings.

    Attributes:
        readings: ``tower_id``, ``timestamp``, ``region``, ``signal_strength``, ``data_volume_mb``, ``event_time``,
            and its UTC ``date`` and ``epoch_hour``.
        size: Upper bound on the number of readings. If 0, Spark chooses the partition count.
    """

    readings: DataFrame
    period: Period
    size: int = 0

    @classmethod
    def settle(
        cls,
        silver_df: DataFrame,
        period: Period | None = None,
        tiebreakers: Sequence[str] = (),
    ) -> "History":
        """Filter readings to the period and deduplicate them, keeping the row from the latest batch.

        The period defaults to the range of batch dates, which excludes readings from reset clocks. Duplicates within
        a batch are resolved by the ``tiebreakers`` columns, keeping the row with the lowest values.
        """
        period = period or Period.of(silver_df)
        row_count = silver_df.count()
        event_time = col("event_time")
        timestamp = col("timestamp")
        dedup_window = tower_day_window().orderBy(
            timestamp, desc(BATCH_COLUMN), *tiebreakers
        )
        readings_df = (
            silver_df.filter(period.contains(event_time))
            .select(
                *READING_KEY,
                *READING_VALUE_COLUMNS,
                BATCH_COLUMN,
                *tiebreakers,
                utc.utc_date(event_time).alias("date"),
            )
            # Joins on tower and day infer this filter on only some branches, which would prevent shuffle reuse.
            .filter(isnotnull("tower_id") & isnotnull("date"))
            .transform(tasks.spread, row_count, "tower_id", "date")
            .withColumn(
                "superseded", lag(timestamp).over(dedup_window).eqNullSafe(timestamp)
            )
            .filter(~col("superseded"))
            .drop("superseded", BATCH_COLUMN, *tiebreakers)
            .withColumn("event_time", timestamp_seconds(timestamp))
            .withColumn("epoch_hour", utc.epoch_hour(event_time))
        )
        return cls(readings_df, period, row_count)

    def spread(self, df: DataFrame, *keys: str) -> DataFrame:
        """Repartition a DataFrame no larger than the readings, such as `tower_hours`, into bounded partitions."""
        return tasks.spread(df, self.size, *keys)

    def tower_hours(self, *extra_aggs: Column) -> DataFrame:
        """Aggregate readings by tower and hour, including any ``extra_aggs``. Hours without readings are omitted.

        Each tower has at most one row per calendar hour, so a window partitioned by tower is always small.
        """
        return self.readings.groupBy("tower_id", "date", "epoch_hour").agg(
            count("*").alias("readings"),
            F.sum("data_volume_mb").alias("data_volume_mb"),
            avg("signal_strength").alias("signal_strength"),
            F.min("signal_strength").alias("min_signal"),
            F.max("signal_strength").alias("max_signal"),
            *extra_aggs,
        )

    def hours(self) -> DataFrame:
        """Return one row per ``epoch_hour`` in the period."""
        return self.readings.sparkSession.range(
            self.period.first_hour, self.period.end_hour
        ).toDF("epoch_hour")

    def days(self) -> DataFrame:
        """Return one row per ``date`` in the period."""
        day_starts_df = self.readings.sparkSession.range(
            self.period.first_hour, self.period.end_hour, utc.HOURS_PER_DAY
        )
        return day_starts_df.select(utc.epoch_hour_to_date(col("id")).alias("date"))


def tower_day_window() -> WindowSpec:
    """Return a window by tower and date, matching the existing partitioning of `History.readings`."""
    return Window.partitionBy("tower_id", "date")


def busiest_hour_ordering(volume: Column, hour: Column) -> Column:
    """Return a ``max_by`` ordering by volume rounded to four decimals, breaking ties by the earliest hour."""
    return struct(F.round(volume, 4), -hour)
