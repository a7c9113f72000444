"""Tower availability: hourly completeness, outage detection and gap filling."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    avg,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    date_add,
    datediff,
    explode,
    first,
    last,
    lead,
    lit,
    max_by,
    sequence,
    size,
    when,
)

from towerlake.functions import utc
from towerlake.functions.values import is_known_region
from towerlake.operators import runs
from towerlake.operators.history import History, tower_day_window


def build_tower_calendar(history: History, to_period_end: bool = False) -> DataFrame:
    """Return one row per tower and day from its first reading to its last, including days without readings.

    Each row has the day's ``readings`` count and the UTC ``hours`` in which the tower reported.

    Args:
        to_period_end: Add empty days from a tower's last reading to the end of the period.
    """
    reported_df = history.readings.groupBy("tower_id", "date").agg(
        count("*").alias("readings"),
        collect_set(utc.hour_of_day(col("epoch_hour"))).alias("hours"),
    )
    day = col("date")
    exclusive_end = date_add(lit(history.period.last_day) if to_period_end else day, 1)
    next_day = coalesce(
        lead(day).over(Window.partitionBy("tower_id").orderBy(day)), exclusive_end
    )
    has_readings = col("offset") == 0
    return (
        reported_df.withColumn("span", datediff(next_day, day))
        .withColumn("offset", explode(sequence(lit(0), col("span") - 1)))
        .select(
            "tower_id",
            date_add(day, "offset").alias("date"),
            when(has_readings, col("readings")).otherwise(0).alias("readings"),
            when(has_readings, col("hours")).otherwise(array()).alias("hours"),
        )
    )


def hourly_completeness(history: History) -> DataFrame:
    """Return the number of reported hours and the list of missing hours per tower and day."""
    all_hours = sequence(lit(0), lit(utc.HOURS_PER_DAY - 1))
    return build_tower_calendar(history).select(
        "tower_id",
        "date",
        "readings",
        size("hours").alias("hours_reported"),
        array_except(all_hours, "hours").alias("missing_hours"),
    )


def outage_gaps(history: History, min_hours: int = 2) -> DataFrame:
    """Return each tower's reporting gaps after its first reading, with its last reported region.

    Intraday gaps are detected within each tower-day partition. Only those gaps and each day's last reading are
    shuffled again.
    """
    day_window = tower_day_window().orderBy("timestamp")
    end_of_period = lit(history.period.end_hour)
    start = col("epoch_hour") + 1
    end = col("resumes")
    return (
        history.readings.withColumns(
            {
                "resumes": lead("epoch_hour").over(day_window),
                "first_hour": first("epoch_hour").over(day_window),
            }
        )
        .filter(end.isNull() | (end - start >= min_hours))
        .withColumn(
            "resumes", coalesce(end, _lead_by_tower("first_hour"), end_of_period)
        )
        .filter(end - start >= min_hours)
        .select(
            "tower_id",
            utc.hour_start(start).alias("gap_start"),
            utc.hour_start(end).alias("gap_end"),
            (end - start).cast("int").alias("silent_hours"),
            (end == end_of_period).alias("ongoing"),
            "region",
        )
    )


def regional_incidents(
    history: History, min_share: float = 0.5, min_towers: int = 2
) -> DataFrame:
    """Return the intervals in which many towers in a known region were silent at the same time.

    These indicate a shared cause, such as a power outage or a missing file, rather than individual tower faults. Each
    tower is assigned to the last known region it reported. A tower that never reports again counts as silent until the
    end of the period, and an incident that lasts until then is marked ``ongoing``.
    """
    hour, step = col("epoch_hour"), col("step")
    silent_towers = col("silent_towers")
    silent_share = col("silent_share")
    end_of_period = lit(history.period.end_hour)
    hourly_region = max_by(
        "region", when(is_known_region(col("region")), col("timestamp"))
    )
    last_region = last("region", ignorenulls=True).over(
        Window.partitionBy("tower_id").orderBy(hour)
    )
    hourly_df = (
        history.tower_hours(hourly_region.alias("region"))
        .withColumns(
            {
                "silence": coalesce(_lead_by_tower("epoch_hour"), end_of_period)
                - hour
                - 1,
                "region": last_region,
            }
        )
        .filter(col("region").isNotNull())
        .withColumn("step", explode(sequence(lit(0), "silence")))
        .groupBy("region", (hour + step).alias("epoch_hour"))
        .agg(
            count_if(step > 0).alias("silent_towers"),
            avg((step > 0).cast("int")).alias("silent_share"),
        )
    )
    return (
        hourly_df.filter((silent_towers >= min_towers) & (silent_share >= min_share))
        .withColumn("incident", runs.consecutive_hours_group_id("region"))
        .groupBy("region", "incident")
        .agg(
            utc.hour_start(F.min(hour)).alias("incident_start"),
            utc.hour_start(F.max(hour) + 1).alias("incident_end"),
            F.max(silent_towers).alias("peak_silent_towers"),
            F.max(silent_share).alias("peak_silent_share"),
            F.sum(silent_towers).alias("lost_tower_hours"),
            (F.max(hour) + 1 == end_of_period).alias("ongoing"),
        )
        .drop("incident")
    )


def fill_gaps(history: History, max_gap_hours: int = 3) -> DataFrame:
    """Return each tower's hourly series, with short gaps linearly interpolated and marked ``filled``."""
    measures = ("data_volume_mb", "signal_strength")
    step, distance = col("step"), col("distance")

    def interpolate(name: str) -> Column:
        start, end = col(name), col(f"next_{name}")
        return (
            when(step == 0, start)
            .otherwise(start + (end - start) * (step / distance))
            .alias(name)
        )

    last_step = when(distance - 1 <= max_gap_hours, distance - 1).otherwise(0)
    next_values = {f"next_{name}": _lead_by_tower(name) for name in measures}
    return (
        history.spread(history.tower_hours(), "tower_id")
        .withColumns(
            {
                "distance": _lead_by_tower("epoch_hour") - col("epoch_hour"),
                **next_values,
            }
        )
        .withColumn("step", explode(sequence(lit(0), last_step)))
        .select(
            "tower_id",
            utc.hour_start(col("epoch_hour") + step).alias("hour_start"),
            *map(interpolate, measures),
            (step > 0).alias("filled"),
        )
    )


def _lead_by_tower(column: str) -> Column:
    """Return the column's value in the tower's next reported hour."""
    return lead(column).over(Window.partitionBy("tower_id").orderBy("epoch_hour"))
