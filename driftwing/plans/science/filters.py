"""Despiking and smoothing filters for each deployment's time series."""

from collections.abc import Callable, Mapping

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession

from driftwing.functions.numeric import number
from driftwing.operators import rolling
from driftwing.operators.columns import derive, project, stack, summarise
from driftwing.operators.long_windows import (
    DEVIATION,
    MEAN,
    moving_aggregates,
    moving_statistics,
)
from driftwing.plans.science.samples import (
    PROFILE_KEY,
    sample_series,
    select_sample_columns,
    read_samples,
)
from driftwing.workspace import materialize

# Above this size, a sliding-window pass is cheaper than building a window array for every row.
MAX_ARRAY_WINDOW = 51
# Scale factor from median absolute deviation (MAD) to standard deviation for a normal distribution.
MAD_TO_DEVIATION = 1.4826


def apply_filters(
    samples: DataFrame, column: str, filters: Mapping[str, rolling.Filter]
) -> DataFrame:
    """Apply each named filter to `column` and add its result as a new column."""
    steps = {name: (column, rolling_filter) for name, rolling_filter in filters.items()}
    return rolling.rolling(samples, sample_series(samples), steps)


def baseline_steps(
    column: str, baseline_col: str, size: int, method: str
) -> dict[str, tuple[str, rolling.Filter]]:
    """Build the `rolling` steps that despike `column` into `baseline_col`.

    The `median` method suits two-sided noise. `minmax`, a rolling minimum followed by a rolling
    maximum (Briggs et al. 2011), suits optical data, where particles only cause positive spikes.
    """
    if method == "median":
        return {baseline_col: (column, rolling.median(size))}
    if method == "minmax":
        min_col = f"_floor_{column}"
        return {
            min_col: (column, rolling.minimum(size)),
            baseline_col: (min_col, rolling.maximum(size)),
        }
    raise ValueError(
        f"The despiking method must be 'median' or 'minmax', not {method!r}"
    )


def despike(
    samples: DataFrame,
    column: str,
    size: int,
    method: str,
    baseline_col: str = "baseline",
    spike_col: str = "spike",
) -> DataFrame:
    """Split `column` into a baseline and residual spikes using `baseline_steps`."""
    steps = baseline_steps(column, baseline_col, size, method)
    if size <= MAX_ARRAY_WINDOW:
        smoothed = rolling.rolling(samples, sample_series(samples), steps)
    else:
        smoothed = samples
        quantiles = (0.5,) if method == "median" else (0, 1)
        for (name, (source, _)), quantile in zip(steps.items(), quantiles):
            with_stats = moving_statistics(
                smoothed, sample_series(samples), source, size, {name: quantile}
            )
            smoothed = materialize(with_stats)
    return project(
        smoothed,
        *samples.columns,
        baseline_col,
        **{spike_col: f"{column} - {baseline_col}"},
    )


def despike_median(
    spark: SparkSession, data_dir: str, *, column: str = "salinity", size: int = 5
) -> DataFrame:
    """Split a variable (salinity by default) into a rolling median baseline and residual spikes."""
    despiked = despike(read_samples(spark, data_dir), column, size, "median")
    return select_sample_columns(despiked, "baseline", "spike")


def despike_minmax(
    spark: SparkSession, data_dir: str, *, column: str = "bb700_raw", size: int = 7
) -> DataFrame:
    """Split backscatter into a small-particle baseline and large-particle spikes."""
    despiked = despike(read_samples(spark, data_dir), column, size, "minmax")
    return select_sample_columns(despiked, "baseline", "spike")


def rolling_statistics(
    spark: SparkSession,
    data_dir: str,
    *,
    column: str = "salinity",
    size: int = 5,
    custom: Mapping[str, Callable[[Column], Column]] | None = None,
) -> DataFrame:
    """Compute rolling statistics of a variable for use in custom filters.

    `custom` maps additional output column names to functions of the window's array of values.
    """
    statistics = {
        "roll_mean": (MEAN, rolling.mean(size)),
        "roll_median": (0.5, rolling.median(size)),
        "roll_std": (DEVIATION, rolling.deviation(size)),
        "roll_min": (0, rolling.minimum(size)),
        "roll_max": (1, rolling.maximum(size)),
        "roll_p75": (0.75, rolling.percentile(size, 0.75)),
    }
    sliding_stats, filters = (
        {name: specs[i] for name, specs in statistics.items()} for i in (0, 1)
    )
    custom_filters = {
        name: rolling.custom(size, func) for name, func in (custom or {}).items()
    }
    samples = read_samples(spark, data_dir)
    if size <= MAX_ARRAY_WINDOW:
        return select_sample_columns(
            apply_filters(samples, column, filters | custom_filters),
            *statistics,
            *custom_filters,
        )
    samples = select_sample_columns(
        apply_filters(samples, column, custom_filters) if custom_filters else samples,
        column,
        *custom_filters,
    )
    with_stats = moving_statistics(
        samples, sample_series(samples), column, size, sliding_stats
    )
    return select_sample_columns(with_stats, *statistics, *custom_filters)


def moving_envelope(
    spark: SparkSession,
    data_dir: str,
    *,
    column: str = "salinity",
    size: int = 2001,
    tail: float = 0.05,
) -> DataFrame:
    """Compute a rolling median and envelope over many dives to reveal sensor drift and fouling.

    The envelope spans the window's `tail` to `1 - tail` quantiles.
    """
    samples = select_sample_columns(read_samples(spark, data_dir), column)
    percentiles = {"slow_low": tail, "slow_median": 0.5, "slow_high": 1 - tail}
    with_stats = moving_statistics(
        samples, sample_series(samples), column, size, percentiles
    )
    return select_sample_columns(
        derive(with_stats, anomaly=f"{column} - slow_median"), *percentiles, "anomaly"
    )


def despike_hampel(
    spark: SparkSession,
    data_dir: str,
    *,
    column: str = "salinity",
    size: int = 11,
    limit: float = 3,
) -> DataFrame:
    """Apply a Hampel filter, replacing outliers with the rolling median.

    An outlier is more than `limit` standard deviations from the median, estimated from the window's
    median absolute deviation (`spread`). There is no built-in function for that statistic, so this
    also demonstrates passing a custom aggregate.
    """

    def median(values: np.ndarray) -> float:
        sorted_values = np.sort(values)
        return (
            sorted_values[len(values) // 2] + sorted_values[(len(values) - 1) // 2]
        ) / 2

    aggregates = {
        "baseline": median,
        "spread": lambda window: median(abs(window - median(window))),
    }
    samples = select_sample_columns(read_samples(spark, data_dir), column)
    with_stats = moving_aggregates(
        samples, sample_series(samples), column, size, aggregates
    )
    is_spike = f"abs({column} - baseline) > {number(limit * MAD_TO_DEVIATION)} * spread"
    flagged = derive(
        with_stats, is_spike=is_spike, cleaned=f"if({is_spike}, baseline, {column})"
    )
    return select_sample_columns(flagged, *aggregates, "is_spike", "cleaned")


def savitzky_golay_smooth(
    spark: SparkSession, data_dir: str, *, column: str = "salinity", size: int = 11
) -> DataFrame:
    """Apply Savitzky-Golay filters of order 1 and 2. Order 2 preserves peaks better."""
    filters = {
        f"smooth_order{degree}": rolling.savitzky_golay(size, degree)
        for degree in (1, 2)
    }
    return select_sample_columns(
        apply_filters(read_samples(spark, data_dir), column, filters), *filters
    )


def smoothing_effects(
    spark: SparkSession, data_dir: str, *, column: str = "salinity"
) -> DataFrame:
    """Compare three smoothing filters by their mean and maximum absolute change per profile."""
    filters = {
        "median": rolling.median(5),
        "mean": rolling.mean(5),
        "savgol": rolling.savitzky_golay(11, 1),
    }
    non_null = read_samples(spark, data_dir).where(f"{column} IS NOT NULL")
    changes = {name: {"change": f"abs({name} - {column})"} for name in filters}
    return summarise(
        stack(
            apply_filters(non_null, column, filters),
            PROFILE_KEY,
            "filter_name",
            changes,
        ),
        [*PROFILE_KEY, "filter_name"],
        n_values="count(1)",
        mean_abs_change="avg(change)",
        max_abs_change="max(change)",
    )
