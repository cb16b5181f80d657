"""Compare block-partitioned series operators with pandas and plain loops, using small blocks."""

from dataclasses import replace

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from driftwing.operators import rolling
from driftwing.operators.asof import join_asof, latest, nearest
from driftwing.operators.interpolate import (
    interpolate,
    interpolate_at_probes,
    interpolate_at_nearest_row,
)
from driftwing.operators.intervals import join_spans
from driftwing.operators.series import (
    by_range,
    by_time,
    split_into_blocks,
    cut_once,
    running_total,
    with_previous,
)
from tests.support import at, recorded_plans, values


@pytest.fixture(scope="module")
def record() -> pd.DataFrame:
    """Build three irregularly sampled series with long gaps and nulls; only one has `b` values."""
    rng = np.random.default_rng(7)
    frames = []
    for key, size in (("long", 400), ("short", 30), ("single", 1)):
        steps = rng.choice([0.25, 1, 3, 40, 5000], size, p=[0.3, 0.4, 0.2, 0.09, 0.01])
        a, b = rng.normal(size=(2, size))
        a[rng.random(size) < 0.4] = np.nan
        a[100:180] = np.nan
        b[rng.random(size) < (0.95 if key == "long" else 1)] = np.nan
        frames.append(
            pd.DataFrame({"key": key, "time": map(at, steps.cumsum()), "a": a, "b": b})
        )
    return pd.concat(frames).sort_values(["key", "time"], ignore_index=True)


@pytest.fixture
def rows(strained, record):
    shuffled = record.sample(frac=1, random_state=1).astype(object)
    data = [
        (key, time.to_pydatetime(), *(None if np.isnan(x) else x for x in readings))
        for key, time, *readings in shuffled.itertuples(index=False)
    ]
    return strained.createDataFrame(
        data, "key STRING, time TIMESTAMP_NTZ, a DOUBLE, b DOUBLE"
    )


def make_series(df):
    return by_time(df, ["key"], "time")


def in_order(df) -> pd.DataFrame:
    return df.toArrow().to_pandas().sort_values(["key", "time"], ignore_index=True)


def make_points(spark, points, value_col="value"):
    data = [("k", at(seconds), value) for seconds, value in points]
    return spark.createDataFrame(
        data, f"key STRING, time TIMESTAMP_NTZ, {value_col} DOUBLE"
    )


def centered_rolling(pdf: pd.DataFrame, column: pd.Series, window_size: int):
    return (
        column.dropna()
        .groupby(pdf.key)
        .rolling(window_size, min_periods=1, center=True)
    )


def align_to_record(pdf: pd.DataFrame, result: pd.Series) -> pd.Series:
    return result.droplevel(0).reindex(pdf.index)


@pytest.mark.parametrize("by_ranges", [False, True])
def test_interpolation_matches_pandas(rows, record, by_ranges):
    filled_df = interpolate(
        rows, replace(make_series(rows), in_order=by_ranges), {"ia": "a", "b": "b"}
    )
    expected = (
        record.set_index("time")
        .groupby("key")
        .transform(lambda column: column.interpolate("time", limit_area="inside"))
    )
    np.testing.assert_allclose(in_order(filled_df)[["ia", "b"]], expected, atol=1e-6)
    assert filled_df.columns == ["key", "time", "a", "b", "ia"]


def test_skewed_block_is_split_without_changing_results(strained):
    strained.conf.set("spark.driftwing.blockRows", "40")
    seconds = [-30, *(index * 1e-6 for index in range(300)), *range(1, 10), 50]
    df = make_points(
        strained, [(t, None if i % 7 else float(i)) for i, t in enumerate(seconds)]
    )
    assert max(values(split_into_blocks(df, make_series(df)).summary, "_rows")) <= 40
    filled = in_order(interpolate(df, make_series(df), {"filled": "value"}))
    non_null = filled.value.notna()
    expected = np.interp(
        seconds, np.array(seconds)[non_null], filled.value[non_null], right=np.nan
    )
    np.testing.assert_allclose(filled.filled, expected)
    smoothed = in_order(
        rolling.rolling(df, make_series(df), {"x": ("value", rolling.mean(5))})
    )
    np.testing.assert_allclose(
        smoothed.x,
        align_to_record(smoothed, centered_rolling(smoothed, smoothed.value, 5).mean()),
    )


def test_rows_with_identical_timestamps_are_split_by_tiebreaker(strained):
    data = [("k", at(5), n, float(n) if n % 150 == 20 else None) for n in range(400)]
    schema = "key STRING, time TIMESTAMP_NTZ, n LONG, value DOUBLE"
    df = strained.createDataFrame(data, schema)
    series = by_time(df, ["key"], "time", "n")
    assert max(values(split_into_blocks(df, series).summary, "_rows")) <= 100
    filled = values(interpolate(df, series, {"value": "value"}), "n", "value")
    assert filled == [
        (n, n - (n - 20) % 150 if 20 <= n <= 320 else None) for n in range(400)
    ]


def test_chained_operators_reuse_cached_block_splits(strained):
    data = [
        ("k", at(5 + max(n - 250, 0) * 1e-6), n, float(n * n % 17)) for n in range(400)
    ]
    df = strained.createDataFrame(
        data, "key STRING, time TIMESTAMP_NTZ, n LONG, value DOUBLE"
    )
    series = by_time(df, ["key"], "time", "n")
    with cut_once():
        blocks = split_into_blocks(df, series)
        with recorded_plans() as plans:
            cached_blocks = split_into_blocks(df, replace(series, in_order=True))
            smoothed_df = rolling.rolling(df, series, {"x": ("value", rolling.mean(5))})
    assert not plans and cached_blocks.ids == blocks.ids and len(blocks.ids) > 2
    assert max(values(cached_blocks.summary, "_rows")) <= 100
    expected = (
        pd.Series([row[-1] for row in data])
        .rolling(5, min_periods=1, center=True)
        .mean()
    )
    np.testing.assert_allclose([x for _, x in values(smoothed_df, "n", "x")], expected)
    assert len(split_into_blocks(df.where("n < 50"), series).ids) == 1


@pytest.mark.parametrize("limit, whole", [(399, False), (400, True), (1000, True)])
def test_series_are_unsplit_only_if_longest_fits_in_one_block(
    strained, rows, record, limit, whole
):
    strained.conf.set("spark.driftwing.blockRows", limit)
    partitioned_df, series = by_range(rows, ["key"], ["time"])
    assert series.whole == whole
    actual = in_order(
        rolling.rolling(partitioned_df, series, {"x": ("a", rolling.mean(5))})
    )
    np.testing.assert_allclose(
        actual.x, align_to_record(record, centered_rolling(record, record.a, 5).mean())
    )


def test_interpolation_respects_max_gap_and_does_not_extrapolate(strained):
    df = make_points(
        strained, [(0, None), (1, 1.0), (2, None), (21, 21.0), (22, None), (42, 0.0)]
    )
    filled_df = interpolate(df, make_series(df), {"value": "value"}, max_gap=20e6)
    assert [value for _, value in values(filled_df, "time", "value")] == [
        None,
        1,
        2,
        21,
        None,
        0,
    ]


def test_probe_values_are_exact_interpolated_or_null(strained):
    df = make_points(strained, [(0, 0.0), (100, 10.0)])
    probes_df = make_points(
        strained, [(t, float(t)) for t in (-1, 0, 25, 25, 100, 101)], "asked"
    )
    actual = values(
        interpolate_at_probes(probes_df, df, make_series(df), ["value"]),
        "asked",
        "value",
    )
    assert actual == [(-1, None), (0, 0), (25, 2.5), (25, 2.5), (100, 10), (101, None)]


def test_probes_get_interpolated_value_of_nearest_row(strained):
    data = [
        (0, 1, 7.0),
        (0, 2, 0.0),
        (40, 1, 9.0),
        (40, 2, None),
        (100, 1, 10.0),
        (200, 1, None),
    ]
    schema = "key STRING, time TIMESTAMP_NTZ, n LONG, value DOUBLE"
    df = strained.createDataFrame([("k", at(t), *rest) for t, *rest in data], schema)
    series = replace(by_time(df, ["key"], "time", "n"), last_only=True)
    probes_df = make_points(
        strained, [(t, float(t)) for t in (-5, 19, 20, 40, 69, 70, 150, 999)], "asked"
    )
    result_df = interpolate_at_nearest_row(
        probes_df, df, series, {"filled": "value"}, "position"
    )
    result_df = result_df.withColumn(
        "matched", F.expr(f"asked + (position - {series.axis}) / 1e6")
    )
    assert [row[1:] for row in values(result_df, "asked", "matched", "filled")] == [
        *[(0, 0)] * 2,
        *[(40, 4)] * 3,
        (100, 10),
        *[(200, None)] * 2,
    ]


def test_running_total_and_previous_value_cross_block_boundaries(rows, record):
    totals_df = running_total(rows, make_series(rows), "a IS NOT NULL", "seen")
    actual = in_order(with_previous(totals_df, make_series(rows), "a", "previous"))
    assert (
        actual.seen.tolist() == record.a.notna().groupby(record.key).cumsum().tolist()
    )
    expected = record.groupby("key").a.transform(lambda column: column.ffill().shift())
    np.testing.assert_array_equal(actual.previous, expected)


@pytest.mark.parametrize("blocks", ["time", "range"])
def test_single_and_chained_rolling_filters_match_pandas(rows, record, blocks):
    series = make_series(rows)
    if blocks == "range":
        rows, series = by_range(rows, ["key"], ["time"])
    steps = {
        "mean": ("a", rolling.mean(5)),
        "std": ("a", rolling.deviation(5)),
        "long_std": ("a", rolling.deviation(101)),
        "p75": ("a", rolling.percentile(5, 0.75)),
        "low": ("a", rolling.minimum(7)),
        "opened": ("low", rolling.maximum(7)),
        "median": ("b", rolling.median(11)),
    }
    rolling_min = align_to_record(record, centered_rolling(record, record.a, 7).min())
    expected = {
        "mean": centered_rolling(record, record.a, 5).mean(),
        "std": centered_rolling(record, record.a, 5).std(ddof=0),
        "long_std": centered_rolling(record, record.a, 101).std(ddof=0),
        "p75": centered_rolling(record, record.a, 5).quantile(0.75),
        "opened": centered_rolling(record, rolling_min, 7).max(),
        "median": centered_rolling(record, record.b, 11).median(),
    }
    actual = in_order(rolling.rolling(rows, series, steps))
    for name, result in expected.items():
        np.testing.assert_allclose(
            actual[name], align_to_record(record, result), atol=1e-9, err_msg=name
        )


@pytest.mark.parametrize("half", [4, 20])
def test_savitzky_golay_matches_polynomial_fit(rows, half):
    steps = {"smooth": ("a", rolling.savitzky_golay(2 * half + 1, 3))}
    actual = in_order(rolling.rolling(rows, make_series(rows), steps)).query(
        "key == 'long'"
    )
    non_null = actual.a.dropna().to_numpy()
    expected = non_null.copy()
    for center in range(half, len(non_null) - half):
        window = non_null[center - half : center + half + 1]
        expected[center] = np.polyfit(range(-half, half + 1), window, 3)[-1]
    np.testing.assert_allclose(actual.smooth.dropna(), expected, atol=1e-9)


def test_rolling_accepts_pandas_udf_as_window_statistic(rows, record):
    ptp_udf = F.pandas_udf(lambda windows: windows.map(lambda w: np.ptp(w)), "DOUBLE")
    steps = {"x": ("a", rolling.custom(3, ptp_udf))}
    actual = in_order(rolling.rolling(rows, make_series(rows), steps))
    np.testing.assert_allclose(
        actual.x,
        align_to_record(record, centered_rolling(record, record.a, 3).apply(np.ptp)),
    )


def test_invalid_window_parameters_are_rejected():
    with pytest.raises(ValueError, match="odd"):
        rolling.median(4)
    with pytest.raises(ValueError, match="degree"):
        rolling.savitzky_golay(3, 3)


@pytest.mark.parametrize(
    ("rule", "expected"),
    [
        (nearest(), [0, 10, 10, 10, 10, 20, 40, 40]),
        (latest(), [None, 0, 10, 10, 10, 10, 20, 40]),
    ],
)
def test_asof_join_handles_ties_duplicates_and_out_of_range_probes(
    strained, rule, expected
):
    df = make_points(strained, [(t, float(t)) for t in (0, 10, 20, 40)])
    probes_df = make_points(
        strained, [(t, float(t)) for t in (-7, 5, 10, 10, 14, 15, 30, 999)], "asked"
    )
    joined_df = join_asof(probes_df, df, make_series(df), "time", rule)
    assert [value for _, value in values(joined_df, "asked", "value")] == expected


def test_interval_join_matches_nested_loop_join(rows, record):
    bounds = [
        (0, 50),
        (50, 9000),
        (20, 20),
        (9000, 10),
        (-50 * 365 * 86400, 5100),
        (100, 4e6),
    ]
    spans = [
        ("long", index, at(start), at(end)) for index, (start, end) in enumerate(bounds)
    ]
    spans.append(("short", 9, record.time.iloc[-2].to_pydatetime(), at(1e7)))
    schema = "key STRING, span INT, start_time TIMESTAMP_NTZ, end_time TIMESTAMP_NTZ"
    joined_df = join_spans(
        rows, rows.sparkSession.createDataFrame(spans, schema), ["key"], "time"
    )
    expected = [
        (index, time)
        for key, index, start, end in spans
        for time in record.time[record.key == key]
        if start <= time <= end
    ]
    assert values(joined_df, "span", "time") == expected
