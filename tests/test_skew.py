"""Test that the skew-handling operators, which split large groups, match naive reference implementations."""

import itertools
import random

import numpy as np
import pytest

from tests.builders import at, make_history, utc_time
from tests.compare import assert_rows_equal
from towerlake.operators import joins, ranks, runs
from towerlake.sources.scratch import create_small_df


@pytest.mark.parametrize("task_values", [10_000, 40], ids=["whole groups", "ranges"])
def test_quantiles_match_numpy(spark, monkeypatch, task_values):
    monkeypatch.setattr(ranks, "TASK_VALUES", task_values)
    rng = np.random.default_rng(4)
    groups = {
        "large": rng.lognormal(size=700),
        "clustered": 100 + rng.random(200) * 1e-9,
        "ties": rng.integers(-2, 3, size=300).astype(float),
        "four": np.array([1.0, 2.0, 3.0, 10.0]),
        "one": np.array([7.0]),
        None: np.array([-1.0, 1.0]),
    }
    rows = [
        (name, float(value)) for name, values in groups.items() for value in values
    ] + [("one", None)]
    counts_df = ranks.value_counts(
        create_small_df(spark, rows, "name string, x double").repartition(3),
        ["name"],
        "x",
    )
    probabilities = [0.0, 0.25, 0.5, 0.75, 1.0]
    quantiles_df = (
        ranks.rank_values(counts_df, ["name"])
        .groupBy("name")
        .agg(*map(ranks.quantile, probabilities))
    )
    assert_rows_equal(
        quantiles_df,
        [
            (name, *map(float, np.quantile(values, probabilities)))
            for name, values in groups.items()
        ],
    )


def test_global_ranks_are_continuous_across_range_partitions(spark, monkeypatch):
    monkeypatch.setattr(ranks, "TASK_VALUES", 7)
    counts_df = create_small_df(
        spark, [(float(value), 2) for value in range(50)], "value double, copies bigint"
    )
    assert_rows_equal(
        ranks.rank_values(counts_df, []),
        [(float(value), 2, 2 * value, 100) for value in range(50)],
    )


def test_infinity_sorts_last_and_does_not_affect_other_quantiles(spark):
    df = create_small_df(
        spark, [(value,) for value in (1.0, 2.0, 3.0, 4.0, float("inf"))], "x double"
    )
    ranked_df = ranks.rank_values(ranks.value_counts(df, [], "x"), [])
    assert_rows_equal(
        ranked_df.agg(ranks.quantile(0.75), ranks.quantile(1.0)), [(4.0, float("inf"))]
    )


@pytest.mark.parametrize("broadcast_rows", [100, 0], ids=["broadcast", "salted"])
def test_lookup_join_does_not_drop_or_duplicate_rows(
    spark, monkeypatch, broadcast_rows
):
    monkeypatch.setattr(joins, "BROADCAST_ROWS", broadcast_rows)
    keys = [1] * 200 + [2, 3, None]
    skewed_df = create_small_df(spark, enumerate(keys), "id int, key int")
    lookup = joins.SkewSafeLookup(
        create_small_df(spark, [(1, "a"), (2, "b"), (9, "z")], "key int, label string"),
        ["key"],
    )
    assert lookup.is_small == (broadcast_rows > 0)
    joined_df = lookup.join(skewed_df, spread_by="id", how="left").select("id", "label")
    assert_rows_equal(
        joined_df,
        [(row_id, {1: "a", 2: "b"}.get(key)) for row_id, key in enumerate(keys)],
    )


@pytest.mark.parametrize("min_readings", [1, 4])
def test_runs_merged_across_days_match_sequential_scan(spark, min_readings):
    rng = random.Random(5)
    readings, expected = [], []
    for tower, (count, repeat_probability) in enumerate(
        [(400, 0.7), (60, 0.95), (12, 0.6), (9, 1.0), (1, 0.0)]
    ):
        epochs = sorted(rng.sample(range(at(), at(days=9)), count))
        signals = list(
            itertools.accumulate(
                epochs,
                lambda prev, _: (
                    prev
                    if rng.random() < repeat_probability
                    else rng.choice([-70.0, -80.0])
                ),
                initial=-70.0,
            )
        )[1:]
        readings += [
            (tower, "NORTH", epoch, signal, 1)
            for epoch, signal in zip(epochs, signals, strict=True)
        ]
        event_times = [*map(utc_time, epochs), None]
        start = 0
        for run_number, (signal, run) in enumerate(itertools.groupby(signals), 1):
            end = start + len(list(run))
            if end - start >= min_readings:
                expected.append(
                    (
                        tower,
                        run_number,
                        signal,
                        end - start,
                        event_times[start],
                        event_times[end - 1],
                        event_times[end],
                    )
                )
            start = end

    history = make_history(spark, readings)
    runs_df = runs.find_equal_value_runs(
        history.readings, ["signal_strength"], min_readings
    )
    assert_rows_equal(runs_df, expected)
