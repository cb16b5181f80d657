"""Detect and mask outlier values and outlier profiles within each deployment."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from driftwing.functions.numeric import floor_to_multiple, number
from driftwing.operators import rolling
from driftwing.operators.columns import Step, derive, project, stack, summarise
from driftwing.operators.lookup import (
    has_small_groups,
    materialize_lookup,
    with_window_aggregates,
    with_group_aggregates,
)
from driftwing.operators.percentiles import column_percentiles, exact_percentiles
from driftwing.operators.series import by_range
from driftwing.plans.science.samples import (
    PROFILE_KEY,
    distinct_profiles,
    select_sample_columns,
    read_samples,
)
from driftwing.session import run_concurrently
from driftwing.workspace import write_counted

CELL_METRES = 10
CELL_WINDOW = 5
DEEP_WATER_METRES = 300


def _exceeds(value: str, limit: str) -> str:
    """Build a `value > limit` predicate with a floating-point tolerance.

    In a group of two values, each is exactly one standard deviation from the mean, so rounding
    error alone could otherwise flag them.
    """
    return f"coalesce({value} > {limit} + abs({limit}) * 1e-12, false)"


def _mask_by(limits: DataFrame, conditions: Mapping[str, str]) -> Step:
    """Build a step that joins per-deployment `limits` and nulls values matching `conditions`."""
    mask_exprs = {
        name: f"if({condition}, NULL, {name})" for name, condition in conditions.items()
    }
    limits_lookup = materialize_lookup(limits)
    return lambda df: project(
        df.join(limits_lookup, "deployment", "left"),
        **{c: mask_exprs.get(c, c) for c in df.columns},
    )


def quartile_mask(samples: DataFrame, multipliers: Mapping[str, float]) -> Step:
    """Build a reusable `mask_by_quartiles` step with IQR bounds computed from `samples`."""
    columns = {name: name for name in multipliers}
    conditions = {}
    for name, multiplier in multipliers.items():
        margin = f"{number(multiplier)} * ({name}_q3 - {name}_q1)"
        conditions[name] = (
            f"{name} < {name}_q1 - {margin} OR {name} > {name}_q3 + {margin}"
        )
    quartiles = column_percentiles(
        samples, ["deployment"], columns, {"q1": 0.25, "q3": 0.75}
    )
    return _mask_by(quartiles, conditions)


def mask_by_quartiles(
    samples: DataFrame, multipliers: Mapping[str, float]
) -> DataFrame:
    """Null values outside [Q1 - k * IQR, Q3 + k * IQR], where k is the column's multiplier."""
    return quartile_mask(samples, multipliers)(samples)


def mask_by_deviation(
    samples: DataFrame, multipliers: Mapping[str, float]
) -> DataFrame:
    """Null values whose absolute z-score within the deployment exceeds the column's multiplier."""
    aggregates, conditions = {}, {}
    for name, multiplier in multipliers.items():
        # Clamp the mean to [min, max] so rounding error cannot shift it for a constant column.
        aggregates[f"{name}_mean"] = (
            f"least(greatest(avg({name}), min({name})), max({name}))"
        )
        aggregates[f"{name}_reach"] = f"{number(multiplier)} * stddev_pop({name})"
        conditions[name] = _exceeds(f"abs({name} - {name}_mean)", f"{name}_reach")
    return _mask_by(summarise(samples, ["deployment"], **aggregates), conditions)(
        samples
    )


def horizontal_outliers(
    samples: DataFrame,
    depth_thresholds: Mapping[str, float],
    multiplier: float,
    fraction: float,
) -> DataFrame:
    """Flag profiles that deviate from their neighbours, one row per profile and column with data.

    Profiles are averaged into 10 m cells, and each cell is compared with the rolling mean across
    profiles at that depth. A profile is `masked` if more than `fraction` of its cells at or below
    the column's depth threshold are outliers. The threshold can exclude the naturally variable
    surface layer.
    """
    cases = {
        name: {"value": f"double({name})", "deep": f"top >= {number(depth)}"}
        for name, depth in depth_thresholds.items()
    }
    binned = derive(
        samples.where("idepth IS NOT NULL"),
        top=floor_to_multiple("idepth", CELL_METRES),
    )
    readings = stack(binned, [*PROFILE_KEY, "top"], "variable", cases).where(
        "value IS NOT NULL"
    )
    group_keys = ["deployment", "variable"]
    cells = summarise(
        readings, [*group_keys, "top", "deep", "profile_id"], value="avg(value)"
    )
    cells, cell_series = by_range(cells, [*group_keys, "top"], ["profile_id"])
    smoothed = rolling.rolling(
        cells, cell_series, {"around": ("value", rolling.mean(CELL_WINDOW))}
    )
    residuals = project(
        smoothed, *group_keys, "profile_id", "deep", off="around - value"
    )
    is_outlier = _exceeds("abs(off - centre)", f"({number(multiplier)} * spread)")
    counts = summarise(
        with_group_aggregates(
            residuals, group_keys, centre="avg(off)", spread="stddev_pop(off)"
        ),
        [*PROFILE_KEY, "variable"],
        n_cells="count_if(deep)",
        n_outliers=f"count_if(deep AND {is_outlier})",
    )
    exceeds_fraction = f"try_divide(n_outliers, n_cells) > {number(fraction)}"
    return derive(counts, masked=f"coalesce({exceeds_fraction}, false)")


def mask_horizontal_outliers(
    samples: DataFrame,
    depth_thresholds: Mapping[str, float],
    multiplier: float,
    fraction: float,
) -> DataFrame:
    """Null each given column in the profiles that `horizontal_outliers` flags for that column."""
    outliers = horizontal_outliers(
        samples, depth_thresholds, multiplier, fraction
    ).where("masked")
    flags = {f"_masks_{name}": f"any(variable = '{name}')" for name in depth_thresholds}
    profiles = materialize_lookup(summarise(outliers, PROFILE_KEY, **flags))
    mask_exprs = {name: f"if(_masks_{name}, NULL, {name})" for name in depth_thresholds}
    return derive(samples.join(profiles, PROFILE_KEY, "left"), **mask_exprs).drop(
        *flags
    )


def _aggregate_mean_or_median(
    df: DataFrame, keys: list[str], column: str, statistic: str, alias: str
) -> DataFrame:
    if statistic == "median":
        return exact_percentiles(df, keys, column, {alias: 0.5})
    if statistic == "mean":
        return summarise(df, keys, **{alias: f"avg({column})"})
    raise ValueError(f"The statistic must be 'mean' or 'median', not {statistic!r}")


def _with_centre_and_spread(profiles: DataFrame, statistic: str) -> DataFrame:
    keys = ["deployment"]
    spread = "stddev_pop(deep_value)"
    if statistic == "mean":
        return with_group_aggregates(
            profiles, keys, centre="avg(deep_value)", spread=spread
        )
    materialized = write_counted(profiles)
    if has_small_groups(materialized, keys):
        return with_window_aggregates(
            materialized.rows, keys, centre="percentile(deep_value, 0.5)", spread=spread
        )
    medians = exact_percentiles(materialized.rows, keys, "deep_value", {"centre": 0.5})
    stats = medians.join(summarise(materialized.rows, keys, spread=spread), keys)
    return materialized.rows.join(materialize_lookup(stats), keys, "left")


def flag_fouled_profiles(
    samples: DataFrame,
    column: str,
    statistic: str,
    multiplier: float,
    min_depth: float = DEEP_WATER_METRES,
    listed: DataFrame | None = None,
) -> DataFrame:
    """Flag profiles with a high optical signal deeper than `min_depth`, where water should be clear.

    `deep_value` is the profile's mean or median at those depths. A profile is `bad` if this exceeds
    `deep_limit`: the same statistic over the deployment's profiles plus `multiplier` standard
    deviations. If `listed` is given, return a row for each of its profiles, even without deep data.
    """
    deep_samples = samples.where(f"idepth > {number(min_depth)}")
    deep_values = _aggregate_mean_or_median(
        deep_samples, PROFILE_KEY, column, statistic, "deep_value"
    )
    profiles = (
        deep_values if listed is None else listed.join(deep_values, PROFILE_KEY, "left")
    )
    limit = f"centre + {number(multiplier)} * spread"
    with_stats = _with_centre_and_spread(profiles, statistic)
    with_limit = project(with_stats, *profiles.columns, deep_limit=limit)
    return derive(with_limit, bad=_exceeds("deep_value", "deep_limit"))


def fouling_mask(
    samples: DataFrame, column: str, statistic: str, multiplier: float
) -> Step:
    """Build a step that nulls `column` in fouled profiles and flags them as `bad_profile`."""
    fouled = flag_fouled_profiles(samples, column, statistic, multiplier).where("bad")
    fouled_lookup = materialize_lookup(fouled.select(*PROFILE_KEY, "bad"))
    mask_exprs = {column: f"if(bad, NULL, {column})", "bad_profile": "bad IS NOT NULL"}
    return lambda df: derive(
        df.join(fouled_lookup, PROFILE_KEY, "left"), **mask_exprs
    ).drop("bad")


def outlier_mask_iqr(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mask IQR outliers, using wide bounds for fluorescence to preserve real blooms."""
    source_columns = {
        "salinity_iqr": "salinity",
        "bb700_iqr": "bb700_raw",
        "flr_iqr": "flr_raw",
    }
    multipliers = {"salinity_iqr": 1.5, "bb700_iqr": 3, "flr_iqr": 100}
    samples = derive(read_samples(spark, data_dir), **source_columns)
    return select_sample_columns(
        mask_by_quartiles(samples, multipliers), *source_columns
    )


def outlier_mask_std(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mask salinity and backscatter outliers by z-score."""
    source_columns = {"salinity_std": "salinity", "bb700_std": "bb700_raw"}
    samples = derive(read_samples(spark, data_dir), **source_columns)
    return select_sample_columns(
        mask_by_deviation(samples, {"salinity_std": 1.5, "bb700_std": 3}),
        *source_columns,
    )


def horizontal_outlier_profiles(
    spark: SparkSession,
    data_dir: str,
    *,
    column: str = "salinity",
    multiplier: float = 3,
    depth_threshold: float = 400,
    fraction: float = 0.1,
) -> DataFrame:
    """Flag profiles whose deep values deviate from those of neighbouring dives."""
    samples = read_samples(spark, data_dir)
    flags = horizontal_outliers(
        samples, {column: depth_threshold}, multiplier, fraction
    )
    profiles = distinct_profiles(samples).join(
        flags.drop("variable"), PROFILE_KEY, "left"
    )
    return profiles.fillna({"n_cells": 0, "n_outliers": 0, "masked": False})


def bad_optical_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag profiles in which sensor fouling inflates backscatter or fluorescence."""
    samples = read_samples(spark, data_dir)

    def check_fouling(column: str, statistic: str, multiplier: float) -> DataFrame:
        profiles = distinct_profiles(samples)
        flags = flag_fouled_profiles(
            samples, column, statistic, multiplier, listed=profiles
        )
        result_columns = ("deep_value", "deep_limit", "bad")
        return project(flags, *PROFILE_KEY, f"'{column}' AS variable", *result_columns)

    backscatter, fluorescence = run_concurrently(
        spark,
        lambda: check_fouling("bb700_raw", "median", 1),
        lambda: check_fouling("flr_raw", "mean", 4),
    )
    return backscatter.union(fluorescence)
