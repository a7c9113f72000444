"""Queries on regions, towers and deliveries over the silver history."""

from pyspark.sql import DataFrame, SparkSession

from towerlake.analytics import (
    availability,
    deliveries,
    placement,
    regions,
    sketches,
    towers,
)
from towerlake.queries.dataset import Dataset
from towerlake.sources.lake import Lake
from towerlake.sources.tables import collect_batch_dates


def kpi_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up traffic, signal and tower counts by day, week and period, per region and network-wide.

    Means and distinct tower counts are not additive, so each rollup level is computed here.
    """
    return regions.kpi_rollup(Dataset(spark, data_dir).settled_history())


def region_hourly_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a continuous hourly traffic series, pivoted to one column per region.

    Hours without readings are zero-filled so that charts show an outage instead of interpolating across it.
    """
    return regions.hourly_grid(Dataset(spark, data_dir).settled_history())


def region_busy_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the peak traffic hour per region and day.

    Capacity planning is based on the peak hour rather than the daily mean.
    """
    return regions.busy_hours(Dataset(spark, data_dir).settled_history())


def region_traffic_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each region's daily traffic with its weekly mean, week-over-week ratio and running total.

    Comparing full weeks and matching weekdays removes weekly seasonality from the trend.
    """
    return regions.traffic_trend(Dataset(spark, data_dir).settled_history())


def region_traffic_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the hours in which a region's traffic spiked or dropped sharply.

    Each hour is compared with the same hour on comparable days, so the regular evening peak is not flagged.
    """
    return regions.traffic_anomalies(Dataset(spark, data_dir).settled_history())


def top_towers_by_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten towers by traffic per region and day."""
    return regions.top_towers(Dataset(spark, data_dir).settled_history())


def signal_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distribution of each region's readings and traffic by signal level.

    A good mean can hide a large share of readings with poor signal.
    """
    return regions.signal_histogram(Dataset(spark, data_dir).settled_history())


def tower_daily_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each tower's daily metrics and peak hour.

    This is the drill-down from the daily metrics per region.
    """
    return towers.daily_summary(Dataset(spark, data_dir).settled_history())


def tower_volume_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find readings whose volume is an outlier for their own tower.

    A spike at a rural site is normal traffic in a city, so a single outlier threshold cannot fit both.
    """
    return towers.volume_anomalies(Dataset(spark, data_dir).settled_history())


def weak_signal_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find episodes in which a tower had weak signal for consecutive hours.

    The traffic during each episode indicates its impact.
    """
    return towers.weak_signal_episodes(Dataset(spark, data_dir).settled_history())


def stuck_value_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs in which a tower repeated the same signal and volume.

    Readings from a stuck sensor pass row-level validation, so the fault is only detectable from the repetition.
    """
    return towers.stuck_value_runs(Dataset(spark, data_dir).settled_history())


def tower_signal_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a trend to each tower's signal over time.

    A steady decline reveals ageing equipment while the signal is still within the valid range.
    """
    return towers.signal_trend(Dataset(spark, data_dir).settled_history())


def tower_hourly_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the missing hours per tower and day.

    Totals implicitly assume that every tower reports every hour.
    """
    return availability.hourly_completeness(Dataset(spark, data_dir).settled_history())


def tower_outage_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps of two hours or more in each tower's readings.

    A gap that reaches the end of the history is marked as ongoing.
    """
    return availability.outage_gaps(Dataset(spark, data_dir).settled_history())


def region_outage_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find intervals in which at least half of a region's towers were not reporting, which suggests a common cause."""
    return availability.regional_incidents(Dataset(spark, data_dir).settled_history())


def tower_gap_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each tower's hourly series with short gaps filled.

    Time series tools need regular intervals. Long gaps stay unfilled, and imputed hours are flagged.
    """
    return availability.fill_gaps(Dataset(spark, data_dir).settled_history())


def tower_region_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each tower's region assignments with their validity intervals.

    There is no tower reference table, so assignments are derived from the readings.
    """
    return placement.region_history(Dataset(spark, data_dir).settled_history())


def region_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the tower's point-in-time region for each reading with a missing or unknown region.

    Without this repair, their traffic is missing from the totals of the four regions.
    """
    return placement.repair_regions(Dataset(spark, data_dir).settled_history())


def late_arrival_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the arrival lag, in days, of each batch's readings.

    This shows how long to wait before treating a day's totals as final.
    """
    return deliveries.late_arrivals(Dataset(spark, data_dir).reading_history())


def cross_batch_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find readings that are stored in more than one batch.

    Deduplication runs per batch, so gold counts these more than once.
    """
    return deliveries.cross_batch_duplicates(Dataset(spark, data_dir).reading_history())


def epoch_unit_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recover the event times of readings with epoch timestamps in milliseconds or microseconds.

    These readings are in silver, but have no event time and so never reach gold.
    """
    return deliveries.repair_epoch_units(Dataset(spark, data_dir).reading_history())


def tower_clock_faults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find towers whose clocks use the wrong epoch unit, run ahead or were reset, with the affected traffic.

    Towers with a persistent fault need repair; the others only sent isolated bad timestamps.
    """
    return deliveries.clock_faults(Dataset(spark, data_dir).reading_history())


def resend_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the clean readings that the redelivered batches would add, remove or change.

    A rerun overwrites the whole day, so regressions in the new file should be caught beforehand.
    """
    dataset = Dataset(spark, data_dir)
    return deliveries.resend_diff(dataset.raw_readings(), dataset.resent_readings())


def approx_active_towers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a tower sketch per day and region, and return approximate daily and trailing-week distinct counts.

    Unlike distinct counts, sketches can be merged across any set of days.
    """
    silver = Dataset(spark, data_dir).reading_history()
    sketch_table = Lake.fresh(spark).tower_sketches
    sketch_table.replace(sketches.tower_sketches(silver), collect_batch_dates(silver))
    return sketches.active_towers(sketch_table.read())


def approx_signal_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate low, median and high signal percentiles and peak volume per region and day."""
    return sketches.signal_percentiles(Dataset(spark, data_dir).reading_history())
