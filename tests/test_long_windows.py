"""Tests for large rolling windows and user-defined window functions against pandas."""

import numpy as np
import pandas as pd
import pytest
from hypothesis import given
from hypothesis import strategies as st

from driftwing.operators.long_windows import moving_aggregates
from driftwing.operators.sliding import OrderStatistics, mean_and_deviation
from driftwing.plans.science import filters
from driftwing.plans.science.samples import sample_series, read_samples
from tests.odd_rows import sample
from tests.support import physical_plan, write_tables


@given(
    st.lists(
        st.sampled_from([-1e30, -2.5, 0.1, 0.1, 34.1, 35]), min_size=1, max_size=40
    ),
    st.integers(0, 25),
    st.sampled_from([0, 0.25, 0.5, 1]),
)
def test_sliding_window_statistics_match_numpy(numbers, half_width, quantile):
    values = np.array(numbers, float)
    windows = [
        values[max(i - half_width, 0) : i + half_width + 1] for i in range(len(values))
    ]
    actual = OrderStatistics(values).percentile(
        half_width, quantile
    ), *mean_and_deviation(values, half_width)
    expected = [
        (np.quantile(x, quantile), x.mean(), x.std() * (np.ptp(x) > 0)) for x in windows
    ]
    assert np.transpose(actual) == pytest.approx(
        np.array(expected), rel=1e-9, abs=1e-12
    )


def test_order_statistics_levels_grow_logarithmically():
    small, large = (OrderStatistics(np.zeros(count)) for count in (2**8, 2**18))
    assert (len(small.levels), len(large.levels)) == (8, 18)


@pytest.fixture(scope="module")
def record(tmp_path_factory) -> tuple[str, pd.Series]:
    """Write a short series and a long one with nulls, gaps and samples shared by two profiles."""
    rng = np.random.default_rng(8)
    seconds = np.cumsum(
        rng.choice([0, 3, 9, 90_000], 20_000, p=[0.01, 0.5, 0.489, 0.001])
    )
    salinity = pd.Series(np.float32(rng.normal(34, 0.1, 20_000)), dtype=float)
    salinity = salinity.mask(rng.random(20_000) < 0.1)
    rows = [
        sample("a", n, int(second), salinity=x)
        for n, (second, x) in enumerate(zip(seconds, salinity))
    ]
    rows.append(sample("b", -1, 0, salinity=1))
    return (
        write_tables(tmp_path_factory.mktemp("record"), profile_samples=rows),
        salinity,
    )


def assert_series_close(found, salinity: pd.Series, **expected: pd.Series) -> None:
    found = (
        found.where("deployment = 'a'").toPandas().set_index("profile_id").sort_index()
    )
    for name, series in expected.items():
        np.testing.assert_allclose(
            found[name], series.reindex(salinity.index), 1e-8, err_msg=name
        )


def test_rolling_statistics_with_large_window_match_pandas(spark, record):
    input_dir, salinity = record
    windows = salinity.dropna().rolling(2001, min_periods=1, center=True)
    result_df = filters.rolling_statistics(spark, input_dir, size=2001)
    assert "collect_list" not in physical_plan(result_df)
    expected = {
        f"roll_{name}": getattr(windows, name)()
        for name in ("mean", "median", "min", "max")
    }
    assert_series_close(
        result_df,
        salinity,
        **expected,
        roll_std=windows.std(0),
        roll_p75=windows.quantile(0.75),
    )


def test_despike_minmax_with_large_window_matches_pandas(spark, record):
    input_dir, salinity = record
    rolling_min = salinity.dropna().rolling(301, min_periods=1, center=True).min()
    result_df = filters.despike_minmax(spark, input_dir, column="salinity", size=301)
    assert_series_close(
        result_df,
        salinity,
        baseline=rolling_min.rolling(301, min_periods=1, center=True).max(),
    )


def test_window_udf_matches_pandas_across_blocks_without_collect_list(strained, record):
    def weighted_sum(window: np.ndarray) -> float:
        return float(window @ np.arange(len(window)))

    input_dir, salinity = record
    strained.conf.set("spark.driftwing.blockSeconds", "300")
    samples_df = read_samples(strained, input_dir)
    result_df = moving_aggregates(
        samples_df, sample_series(samples_df), "salinity", 9, {"lean": weighted_sum}
    )
    assert "ArrowWindowPython" in physical_plan(
        result_df
    ) and "collect_list" not in physical_plan(result_df)
    windows = salinity.dropna().rolling(9, min_periods=1, center=True)
    assert_series_close(result_df, salinity, lean=windows.apply(weighted_sum, raw=True))


def test_even_window_size_is_rejected(spark, record):
    with pytest.raises(ValueError, match="odd"):
        filters.moving_envelope(spark, record[0], size=2000)
