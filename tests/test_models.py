"""Test the models against brute-force reference implementations and held-out readings."""

import itertools
from collections import defaultdict

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, lit, when

from tests.builders import (
    BASE_DATE,
    at,
    day,
    make_history,
    make_bronze_df,
    make_silver_df,
    utc_time,
)
from tests.compare import assert_rows_equal, collect_sorted_rows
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
from towerlake.operators.history import History
from towerlake.queries.dataset import Dataset

INFINITY = float("inf")


@pytest.fixture(scope="module")
def sample(spark, data_dir):
    return Dataset(spark, data_dir).settled_history()


def to_pandas(df):
    return df.toArrow().to_pandas()


def mean_absolute_error(estimates, actual):
    return (estimates - actual).abs().mean()


def override_readings(history, condition, **values):
    """Return the history with the given column values overridden in readings that match the condition."""
    overrides = {
        name: when(condition, value).otherwise(col(name))
        for name, value in values.items()
    }
    return History(history.readings.withColumns(overrides), history.period)


def brute_force_segmentation_cost(series):
    """Return the minimum penalized cost over all ways to split a series into segments of at least three values."""

    def segment_cost(values):
        return ((values - values.mean()) ** 2).sum() + 50

    split_costs = (
        segment_cost(series[:end]) + brute_force_segmentation_cost(series[end:])
        for end in range(3, len(series) - 2)
    )
    return min([segment_cost(series), *split_costs])


def test_signal_segmentation_matches_brute_force_cost(spark):
    rng = np.random.default_rng(11)
    series = {
        tower: np.repeat(rng.uniform(-100, -70, 7), rng.integers(2, 6, 7))[:length]
        + rng.normal(0, 2, length)
        for tower, length in enumerate([1, 2, 5, 6, 6, 7, 11, 14, 14, 14])
    }
    readings = [
        (tower, "N", at(2 * offset, hour), signal + deviation, 1)
        for tower, signals in series.items()
        for offset, signal in enumerate(signals)
        for hour, deviation in enumerate([-1, 1, -30, 60])
    ]
    segments_by_tower = defaultdict(list)
    for row in sorted(
        change_points.segment_signal_levels(make_history(spark, readings)).collect()
    ):
        segments_by_tower[row.tower_id].append(row)

    for tower, signals in series.items():
        segments = segments_by_tower[tower]
        ends = list(itertools.accumulate(row.days for row in segments))
        segment_signals = np.split(signals, ends[:-1])
        assert ends[-1] == len(signals) and [row.segment for row in segments] == list(
            range(1, len(segments) + 1)
        )
        assert [row.last_date for row in segments] == [
            day(2 * (end - 1)) for end in ends
        ]
        assert [row.level for row in segments] == pytest.approx(
            [values.mean() for values in segment_signals]
        )
        assert sum(
            ((values - values.mean()) ** 2).sum() + 50 for values in segment_signals
        ) == pytest.approx(brute_force_segmentation_cost(signals))


def cluster_load_shapes(spark, shapes):
    readings = [
        (tower, "N", at(hours=hour), -70, volume)
        for tower, shape in enumerate(shapes)
        for hour, volume in enumerate(shape)
    ]
    return sorted(load_clusters.cluster_towers(make_history(spark, readings)).collect())


def within_cluster_sse(profiles, labels):
    return sum(
        (
            (profiles[labels == label] - profiles[labels == label].mean(axis=0)) ** 2
        ).sum()
        for label in set(labels)
    )


def test_clustering_sse_is_close_to_brute_force_optimum(spark):
    shapes = np.random.default_rng(12).lognormal(size=(7, 24))
    invalid_shapes = [np.zeros(24), np.ones(23), np.full(24, INFINITY)]
    assignments = cluster_load_shapes(
        spark, [*(shapes * np.arange(1, 8)[:, None]), *invalid_shapes]
    )

    profiles = shapes / shapes.sum(axis=1, keepdims=True)
    labels = np.array([row.cluster for row in assignments])
    min_sse = min(
        within_cluster_sse(profiles, np.array([0, *rest]))
        for rest in itertools.product(range(4), repeat=6)
    )
    assert [row.tower_id for row in assignments] == list(range(7)) and set(labels) == {
        0,
        1,
        2,
        3,
    }
    assert sum(row.distance**2 for row in assignments) == pytest.approx(
        within_cluster_sse(profiles, labels)
    )
    assert within_cluster_sse(profiles, labels) <= 1.01 * min_sse
    assert [row.peak_hour for row in assignments] == list(shapes.argmax(axis=1))


def test_clustering_separates_rare_site_types_in_imbalanced_data(spark):
    rng = np.random.default_rng(13)
    site_types = np.repeat(np.arange(4), [300, 100, 10, 2])
    assignments = cluster_load_shapes(
        spark,
        rng.uniform(0.9, 1.1, (len(site_types), 24)) + 5 * np.eye(24)[site_types * 5],
    )
    assert (
        len(
            {
                (site_type, row.cluster)
                for site_type, row in zip(site_types, assignments, strict=True)
            }
        )
        == 4
    )
    assert {row.cluster for row in assignments} == {0, 1, 2, 3}


@pytest.mark.parametrize("profiles", [1, 2])
def test_cluster_count_does_not_exceed_distinct_profile_count(spark, profiles):
    assignments = cluster_load_shapes(
        spark, [(1 + np.eye(24)[tower % profiles] * 8) * 2**tower for tower in range(6)]
    )
    assert {row.cluster for row in assignments} == set(range(profiles))
    assert max(row.distance for row in assignments) < 1e-12


@pytest.mark.parametrize("overlap", ["wide", "narrow"])
def test_missing_traffic_is_recovered_exactly_when_data_follows_the_model(
    spark, overlap
):
    rng = np.random.default_rng(14)
    levels = rng.uniform(1, 100, 12)
    factors = rng.uniform(0.2, 3, 40)
    levels[3], factors[10] = (0, 0) if overlap == "wide" else (1, 1)
    if overlap == "wide":
        hours_by_tower = [sorted(rng.choice(40, 25, replace=False)) for _ in levels]
    else:
        hours_by_tower = [
            [start, start + 1, start + 3, start + 4] for start in range(0, 36, 3)
        ]
    readings = [
        (tower, "N", at(hours=int(hour)), -70, levels[tower] * factors[hour])
        for tower, hours in enumerate(hours_by_tower)
        for hour in hours
    ]

    expected = []
    for hour in sorted({int(hour) for hours in hours_by_tower for hour in hours}):
        observed_levels = [
            level
            for level, hours in zip(levels, hours_by_tower, strict=True)
            if hour in hours
        ]
        missing_levels = [
            level
            for level, hours in zip(levels, hours_by_tower, strict=True)
            if hours[0] < hour < hours[-1] and hour not in hours
        ]
        expected.append(
            (
                utc_time(at(hours=hour)),
                sum(observed_levels) * factors[hour],
                len(missing_levels),
                sum(missing_levels) * factors[hour],
            )
        )
    assert_rows_equal(
        missing_traffic.missing_traffic(make_history(spark, readings)), expected
    )


@pytest.mark.parametrize("stretches", [768, 300])
def test_missing_traffic_converges_on_a_chain_of_short_lived_towers(
    spark, monkeypatch, stretches
):
    monkeypatch.setattr(missing_traffic, "STRETCHES", stretches)
    rng = np.random.default_rng(15)
    levels = rng.uniform(1, 100, 668)
    factors = rng.uniform(0.2, 3, 672)
    readings = [
        (tower, "N", at(hours=hour), -70, level * factors[hour])
        for tower, level in enumerate(levels)
        for hour in (tower, tower + 1, tower + 3, tower + 4)
    ]
    estimates = (
        missing_traffic.missing_traffic(make_history(spark, readings))
        .orderBy("hour_start")
        .collect()
    )
    assert [row.missing_mb for row in estimates[2:-2]] == pytest.approx(
        levels * factors[2:-2], rel=1e-7
    )


def test_missing_traffic_matches_iterative_proportional_fitting_on_sample_data(sample):
    volumes = to_pandas(sample.tower_hours()).pivot(
        index="tower_id", columns="epoch_hour", values="data_volume_mb"
    )
    is_observed = volumes.notna().to_numpy()
    factors = np.ones(volumes.shape[1])
    for _ in range(500):
        levels = volumes.sum(axis=1).to_numpy() / (is_observed @ factors)
        factors = volumes.sum(axis=0).to_numpy() / (levels @ is_observed)
    is_missing = (
        (is_observed.cumsum(axis=1) > 0)
        & (is_observed[:, ::-1].cumsum(axis=1)[:, ::-1] > 0)
        & ~is_observed
    )
    estimates = collect_sorted_rows(missing_traffic.missing_traffic(sample))
    assert [row[3] for row in sorted(estimates)] == pytest.approx(
        levels @ is_missing * factors, rel=1e-8
    )


def test_missing_traffic_is_finite_and_non_negative_when_no_fit_exists(spark):
    volumes = {(1, 0): 5, (1, 2): 0, (2, 1): 3, (2, 2): 4, (3, 3): INFINITY}
    readings = [
        (tower, "N", at(hours=hour), -70, volume)
        for (tower, hour), volume in volumes.items()
    ]
    estimates_df = missing_traffic.missing_traffic(make_history(spark, readings))
    assert all(0 <= row.missing_mb < INFINITY for row in estimates_df.collect())


def test_forecast_beats_seasonal_mean_baseline_without_holdout_leakage(sample):
    holdout_start = sample.period.last(7).first_day
    backtest_df = forecast.backtest(sample)
    backtest_pdf = to_pandas(backtest_df)
    train_pdf = to_pandas(sample.tower_hours().where(col("date") < holdout_start))
    for pdf, times in (
        (backtest_pdf, backtest_pdf.hour_start),
        (train_pdf, pd.to_datetime(train_pdf.epoch_hour, unit="h")),
    ):
        pdf["hour"], pdf["weekend"] = times.dt.hour, times.dt.weekday >= 5
    group_keys = ["tower_id", "hour", "weekend"]
    eval_pdf = backtest_pdf.join(
        train_pdf.groupby(group_keys).data_volume_mb.mean(), on=group_keys
    ).dropna()

    assert len(backtest_pdf) == 168 * train_pdf.tower_id.nunique()
    assert mean_absolute_error(
        eval_pdf.forecast_mb, eval_pdf.actual_mb
    ) < mean_absolute_error(eval_pdf.data_volume_mb, eval_pdf.actual_mb)
    perturbed_history = override_readings(
        sample, col("date") >= holdout_start, data_volume_mb=1e6
    )
    assert_rows_equal(
        forecast.backtest(perturbed_history).drop("actual_mb"),
        collect_sorted_rows(backtest_df.drop("actual_mb")),
    )


def test_forecast_is_finite_for_towers_with_minimal_history(spark):
    readings = [
        (1, "N", at(), -70, 8),
        (2, "N", at(), -70, INFINITY),
        (3, "N", at(), -70, 0),
        (4, "N", at(7), -70, 1),
    ]
    counts_df = (
        forecast.backtest(make_history(spark, readings))
        .groupBy("tower_id", "forecast_mb")
        .count()
    )
    assert_rows_equal(counts_df, [(1, 8.0, 168), (2, 0.0, 168), (3, 0.0, 168)])


def test_outage_risk_is_comparable_to_tower_base_rate_and_uses_only_prior_days(sample):
    risk_df = estimate_outage_risk(sample)
    hour_counts = to_pandas(sample.tower_hours()).groupby(["tower_id", "date"]).size()
    squared_errors = []
    for tower, date, risk, was_short in collect_sorted_rows(risk_df):
        short_day_flags = [
            hour_counts[tower].get(ts.date(), 0) <= 20
            for ts in pd.date_range(hour_counts[tower].index.min(), date)
        ]
        assert was_short == short_day_flags[-1] and 0 <= risk <= 1
        squared_errors.append(
            ((risk - was_short) ** 2, (np.mean(short_day_flags[:-1]) - was_short) ** 2)
        )
    model_brier_score, baseline_brier_score = np.mean(squared_errors, axis=0)
    assert model_brier_score <= 1.1 * baseline_brier_score

    without_last_day = History(
        sample.readings.where(col("date") < sample.period.last_day), sample.period
    )
    assert_rows_equal(
        estimate_outage_risk(without_last_day).drop("was_short"),
        collect_sorted_rows(risk_df.drop("was_short")),
    )


def test_outage_risk_learns_that_outages_persist_past_midnight(spark):
    shutdown_days = {tower: 3 + tower if tower < 20 else 99 for tower in range(25)}
    readings = [
        (tower, "N", at(offset, hour), -70, 1)
        for tower, shutdown_day in shutdown_days.items()
        for offset in range(min(shutdown_day, 21))
        for hour in range(24)
    ]
    risks = {
        row.tower_id: row.risk
        for row in estimate_outage_risk(make_history(spark, readings))
        .where(col("date") == day(20))
        .collect()
    }
    # On each earlier day, between 1 in 25 and 1 in 9 of the towers still active shut down.
    assert 0 < risks[24] < 1 / 9
    assert risks[15] > 0.8


def test_imputation_beats_tower_mean_baseline_without_test_set_leakage(spark, data_dir):
    raw_df = Dataset(spark, data_dir).raw_readings()
    imputed_df = imputation.impute_and_evaluate(raw_df)
    imputed_pdf = to_pandas(imputed_df)
    silver_pdf = to_pandas(cleaning.silver_rows(raw_df))
    latest_batch = silver_pdf.processing_date.max()
    tower_means = (
        silver_pdf[silver_pdf.processing_date < latest_batch]
        .groupby("tower_id")
        .signal_strength.mean()
    )
    test_pdf = (
        imputed_pdf[imputed_pdf.role == "test"]
        .join(tower_means, on="tower_id")
        .dropna()
    )
    actual = test_pdf.actual_signal

    assert (imputed_pdf.role == "test").sum() == (
        silver_pdf.processing_date == latest_batch
    ).sum()
    assert (
        imputed_pdf.estimated_signal.between(-150, 50).all()
        and imputed_pdf[imputed_pdf.role == "missing"].actual_signal.isna().all()
    )
    assert mean_absolute_error(test_pdf.estimated_signal, actual) < mean_absolute_error(
        test_pdf.signal_strength, actual
    )

    is_test_row = col("source_order").isin(test_pdf.source_order.tolist())
    perturbed_df = raw_df.withColumn(
        "signal_strength", when(is_test_row, "12").otherwise(col("signal_strength"))
    )
    assert_rows_equal(
        imputation.impute_and_evaluate(perturbed_df).drop("actual_signal"),
        collect_sorted_rows(imputed_df.drop("actual_signal")),
    )


def test_imputation_falls_back_to_network_signal_for_unseen_towers(spark):
    rows = [
        (BASE_DATE, 1, "N", at(), -60, 1),
        (BASE_DATE, 2, "N", at(), -80, 1),
        (BASE_DATE, 3, "N", at(), None, "inf"),
        (BASE_DATE, 1, "N", at(), None, -1),
        (day(1), 4, "N", at(1), -10, 1),
    ]
    assert_rows_equal(
        imputation.impute_and_evaluate(make_bronze_df(spark, rows)),
        [(3, "missing", 3, -70.0, None), (5, "test", 4, -70.0, -10.0)],
    )


def test_anomaly_scores_flag_per_tower_per_hour_and_multivariate_outliers(spark):
    rng = np.random.default_rng(15)

    def make_normal_reading(tower, offset, hour):
        load_noise = rng.normal(0, 0.3)
        volume = 10 ** (tower + (8 <= hour < 20)) * np.exp(load_noise)
        return (
            tower,
            "N",
            at(offset, hour),
            -70 - 10 * tower - 12 * load_noise + rng.normal(0, 0.5),
            volume,
        )

    train_readings = [
        make_normal_reading(tower, offset, hour)
        for tower in (1, 2)
        for offset in range(21)
        for hour in range(24)
    ]
    history = make_history(
        spark, [*train_readings, (1, "N", at(seconds=1), 50, INFINITY)]
    )
    normal_readings = [
        make_normal_reading(tower, 22, hour) for tower in (1, 2) for hour in range(24)
    ]
    daytime_volume_at_night = (-80, 100)
    other_tower_signal = (-90, 10)
    multivariate_outlier = (-74, 17)
    anomalies = [
        (1, "N", at(23, 2, second), *measurements)
        for second, measurements in enumerate(
            [daytime_volume_at_night, other_tower_signal, multivariate_outlier]
        )
    ]
    edge_cases = [(9, "N", at(23, 2), -85, 30), (1, "N", at(23) * 1_000, -80, 30)]
    silver_df = make_silver_df(
        spark,
        [
            (day(23), *reading)
            for reading in (*normal_readings, *anomalies, *edge_cases)
        ],
    )

    scored_rows = anomaly_scores.score_readings(
        history, silver_df.withColumn("source_order", lit(0))
    ).collect()
    assert len(scored_rows) == len(normal_readings) + len(anomalies) + len(edge_cases)
    assert {row.timestamp for row in scored_rows if row.is_anomaly} == {
        reading[2] for reading in anomalies
    }
    assert {row.tower_id for row in scored_rows if row.basis == "network"} == {9}
    assert all(0 <= row.score < INFINITY for row in scored_rows)
