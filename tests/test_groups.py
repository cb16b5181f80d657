"""Tests for percentiles, ranking, lookups and robust regression on groups spanning many tasks."""

import numpy as np
import pyarrow as pa
import pytest

from driftwing.operators import robust_fit
from driftwing.operators.columns import lower_case_names, require_columns
from driftwing.operators.lookup import materialize_lookup, with_group_aggregates
from driftwing.operators.percentiles import exact_percentiles
from driftwing.operators.ranking import top_n_per_group, keep_last
from driftwing.operators.robust_fit import fit_points, fit_huber_regression
from driftwing.operators.series import number_rows
from tests.support import (
    executed_plan,
    huber_loss,
    min_huber_loss,
    physical_plan,
    values,
)

FRACTIONS = {"p0": 0, "p25": 0.25, "p50": 0.5, "p95": 0.95, "p100": 1}


@pytest.mark.parametrize(
    ("precision", "limit"), [(np.float64, 10**6), (np.float32, 2500), (np.float64, 50)]
)
def test_percentiles_match_numpy(strained, precision, limit):
    strained.conf.set("spark.driftwing.blockRows", str(limit))
    rng = np.random.default_rng(3)
    groups = {
        "signed": rng.normal(size=2000) * 10.0 ** rng.integers(-30, 30, 2000),
        "narrow": np.append(34 + rng.normal(size=3000) * 1e-6, 34.01),
        "tied": rng.choice([-0.0, 0.0, 1.0, 7.5], 500),
        "pair": np.array([1.0, 2.0]),
        "single": np.array([-3.0]),
    }
    groups = {key: readings.astype(precision) for key, readings in groups.items()}
    keys = [key for key, readings in groups.items() for _ in readings] + [
        "pair",
        "empty",
    ]
    readings = np.concatenate([*groups.values(), np.array([np.nan, np.nan], precision)])
    table = pa.table({"key": keys, "x": pa.array(readings, from_pandas=True)})
    df = strained.createDataFrame(table)
    actual = exact_percentiles(df, ["key"], "x", FRACTIONS, count="n").collect()
    assert {row.key: row.n for row in actual} == {
        key: len(x) for key, x in groups.items()
    }
    for row in actual:
        expected = np.quantile(groups[row.key].astype(float), list(FRACTIONS.values()))
        np.testing.assert_allclose(
            [row[name] for name in FRACTIONS], expected, rtol=1e-12
        )


def test_row_numbers_and_top_n_use_code_point_order(strained):
    names = [f"{letter}{index}" for letter in "aZé" for index in range(40)]
    df = strained.createDataFrame(
        [("hot", n) for n in names] + [("cold", "x")], ["key", "name"]
    )
    expected = [
        ("cold", 1, "x"),
        *(("hot", i + 1, name) for i, name in enumerate(sorted(names))),
    ]
    assert (
        values(number_rows(df, ["key"], ["name"], "n"), "key", "n", "name") == expected
    )
    assert (
        values(top_n_per_group(df, ["key"], ["name"], 50, "n"), "key", "n", "name")
        == expected[:51]
    )


def test_keep_last_deduplicates_before_shuffle(spark):
    deduped_df = keep_last(
        spark.range(1000).selectExpr("id % 2 AS key", "id"), ["key"], ["id"]
    )
    pre_shuffle_plan = executed_plan(deduped_df).split("Exchange")[1]
    assert "WindowGroupLimit" in pre_shuffle_plan
    assert values(deduped_df, "id") == [998, 999]


@pytest.mark.parametrize(
    ("size", "join"), [(3, "BroadcastHashJoin"), (4, "SortMergeJoin")]
)
def test_lookup_is_broadcast_only_within_row_threshold(strained, size, join):
    strained.conf.set("spark.driftwing.broadcastRows", "3")
    assert join in executed_plan(
        strained.range(9).join(materialize_lookup(strained.range(size)), "id")
    )


def test_large_lookup_uses_skew_join_for_hot_key(strained):
    strained.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "10k"
    )
    strained.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "10k")
    strained.conf.set("spark.sql.shuffle.partitions", "32")
    df = strained.range(0, 60_000, 1, 8).selectExpr(
        "if(id % 3 = 0, 0, id % 997) AS key", "id"
    )
    joined_df = df.join(materialize_lookup(df.groupBy("key").count()), "key", "left")
    assert "skew=true" in executed_plan(joined_df)


def noisy_line(n_points: int, seed: int) -> tuple[np.ndarray, np.ndarray]:
    """Generate noisy points along y = 1.02 x - 0.6, where every eighth point is an outlier."""
    rng = np.random.default_rng(seed)
    x = rng.uniform(33.5, 35, n_points)
    y = 1.02 * x - 0.6 + rng.normal(0, 0.004, n_points)
    y[::8] += rng.uniform(0.5, 20, len(y[::8]))
    return x, y


@pytest.mark.parametrize("shape", ["noisy", "exact", "mostly_exact", "two_levels"])
def test_local_fit_minimizes_huber_loss(shape):
    x, y = noisy_line(40, seed=1)
    if shape == "two_levels":
        x = np.where(x > 34, 35.0, 34.0)
    elif shape != "noisy":
        y = 2 * x + (shape == "mostly_exact") * (np.arange(40) % 5 == 0)
    params = fit_points(x, y, np.ones(40), 1.5)
    assert huber_loss(x, y, *params) <= min_huber_loss(x, y) * 1.0001 + 1e-7 * len(x)


def test_huber_regression_fits_group_exceeding_task_limit(strained):
    strained.conf.set("spark.driftwing.fitPointsPerTask", "150")
    groups = {"large": noisy_line(600, seed=2), "small": noisy_line(50, seed=3)}
    rows = [
        (key, float(x), float(y))
        for key, points in groups.items()
        for x, y in zip(*points)
    ]
    points_df = strained.createDataFrame(rows, "key STRING, x DOUBLE, y DOUBLE")
    fits = fit_huber_regression(points_df, ["key"], "x", "y").collect()
    assert len(fits) == 2
    for key, *params in fits:
        assert (
            huber_loss(*groups[key], *params) <= min_huber_loss(*groups[key]) * 1.0001
        )
        assert params[0] == pytest.approx(1.02, abs=0.01)


@pytest.mark.parametrize("limit", [20, 1000])
def test_unconverged_fit_returns_null_slope(strained, monkeypatch, limit):
    monkeypatch.setattr(robust_fit, "MOST_STEPS", 2)
    strained.conf.set("spark.driftwing.fitPointsPerTask", str(limit))
    rows = [("g", float(x), float(y)) for x, y in zip(*noisy_line(80, seed=2))]
    points_df = strained.createDataFrame(rows, "key STRING, x DOUBLE, y DOUBLE")
    assert values(
        fit_huber_regression(points_df, ["key"], "x", "y"), "key", "slope"
    ) == [("g", None)]


def test_schema_checks_report_offending_columns(spark):
    df = spark.range(1).selectExpr("1 AS Depth", "2 AS DEPTH", "3 AS pitch")
    with pytest.raises(ValueError, match="differ only in case: depth"):
        lower_case_names(df)
    with pytest.raises(ValueError, match="missing columns: roll, heading"):
        require_columns(df, ["roll", "pitch", "heading"], "a test")


@pytest.mark.parametrize("limit", [100, 300])
def test_group_aggregates_match_for_window_and_join_strategies(strained, limit):
    strained.conf.set("spark.driftwing.blockRows", limit)
    df = strained.range(400).selectExpr("id", "id < 300 AS hot")
    result_df = with_group_aggregates(df, ["hot"], mean="avg(id)")
    assert ("Window" in physical_plan(result_df)) == (limit == 300)
    assert values(result_df, "id", "mean") == [
        (n, 149.5 if n < 300 else 349.5) for n in range(400)
    ]
