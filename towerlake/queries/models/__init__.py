"""Queries that fit a model to the readings."""

from pyspark.sql import DataFrame, SparkSession

from towerlake.models import (
    anomaly_scores,
    change_points,
    forecast,
    imputation,
    load_clusters,
    missing_traffic,
)
from towerlake.models.outage_risk import estimate_outage_risk
from towerlake.operators import cleaning
from towerlake.queries.dataset import Dataset


def tower_traffic_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each tower's forecast and actual hourly traffic for the last week of the history.

    That week is held out from training, so the backtest indicates how accurate a real forecast would be.
    """
    return forecast.backtest(Dataset(spark, data_dir).settled_history())


def tower_outage_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each tower's day-ahead risk of missing four hours or more, for the last week of the history.

    The result ranks towers for maintenance and includes the actual outcomes.
    """
    return estimate_outage_risk(Dataset(spark, data_dir).settled_history())


def tower_load_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group towers into four clusters by the shape of their daily traffic profile.

    Residential, office and transport sites peak at different hours, regardless of their total volume.
    """
    return load_clusters.cluster_towers(Dataset(spark, data_dir).settled_history())


def signal_change_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segment each tower's signal history into piecewise-constant levels.

    Each change point marks the start of a persistent shift, such as one caused by a moved antenna.
    """
    return change_points.segment_signal_levels(
        Dataset(spark, data_dir).settled_history()
    )


def missing_traffic_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the traffic missing from each hourly total because towers did not report.

    This distinguishes a real drop in demand from a reporting gap.
    """
    return missing_traffic.missing_traffic(Dataset(spark, data_dir).settled_history())


def signal_imputation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing signals in the raw rows, and predict the latest batch's signals for evaluation.

    A row without a signal is rejected, so its traffic is lost as well.
    """
    return imputation.impute_and_evaluate(Dataset(spark, data_dir).raw_readings())


def reading_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each new clean reading against the historical baseline for its tower and time of day.

    This detects anomalous combinations of signal and volume that single-column thresholds miss.
    """
    dataset = Dataset(spark, data_dir)
    return anomaly_scores.score_readings(
        dataset.settled_history(), cleaning.silver_rows(dataset.raw_readings())
    )
