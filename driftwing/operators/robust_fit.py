"""Huber regression with joint scale estimation, fitted per group.

For residuals r, the fit minimises the sum of sigma * (1 + H(r / sigma)), where H is quadratic up
to `epsilon` and linear beyond it (Huber 1981, chapter 7). The problem is convex and is solved by
alternating two steps that never increase the loss: set sigma to the root mean square of the
residuals clipped at epsilon * sigma, then refit the line with the outliers down-weighted.

Each refit also yields a feasible point of the dual problem, and hence a lower bound on the optimal
loss. Both local and distributed fits stop once the loss is within `TOLERANCE` of that bound.
"""

import sys
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame

from driftwing.functions.numeric import number
from driftwing.operators.columns import derive, project, summarise
from driftwing.operators.lookup import broadcast_if_small
from driftwing.session import get_setting, task_count
from driftwing.workspace import materialize, write_counted

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Lower bound on sigma, which tends to zero when most points are exactly collinear.
LEAST_SIGMA = 1e-9
# Convergence tolerances for the loss: relative to the optimum, and absolute per point.
TOLERANCE, TOLERANCE_PER_POINT = 1e-4, 1e-8
# Maximum number of iterations. A fit that has not converged by then is rejected.
MOST_STEPS = 20_000
_LINE = ("slope", "intercept", "sigma")


def _fit_weighted_line(
    x: np.ndarray, y: np.ndarray, weight: np.ndarray
) -> tuple[float, float]:
    x_mean = weight @ x / weight.sum()
    y_mean = weight @ y / weight.sum()
    ss_x = weight @ (x - x_mean) ** 2
    slope = weight @ ((x - x_mean) * (y - y_mean)) / ss_x if x.min() < x.max() else 0.0
    return slope, y_mean - slope * x_mean


def fit_points(
    x: np.ndarray, y: np.ndarray, count: np.ndarray, epsilon: float
) -> tuple[float, float, float] | None:
    """Fit a Huber regression in memory, using `count` as frequency weights.

    Return the slope, intercept and sigma, or None if the fit does not converge.
    """
    slope, intercept = _fit_weighted_line(x, y, count)
    abs_resid = np.abs(y - intercept - slope * x)
    sigma = np.inf
    n = count.sum()
    for _ in range(MOST_STEPS):
        sigma = max(
            np.sqrt(count @ np.minimum(abs_resid, epsilon * sigma) ** 2 / n),
            LEAST_SIGMA,
        )
        weight = 1 / np.maximum(abs_resid / (epsilon * sigma), 1)
        slope, intercept = _fit_weighted_line(x, y, count * weight)
        abs_resid = np.abs(y - intercept - slope * x)
        clipped = np.minimum(abs_resid, epsilon * sigma)
        influence = weight * abs_resid
        loss = n * sigma + count @ (clipped * (2 * abs_resid - clipped)) / sigma
        scale = max(
            influence.max() / epsilon, np.sqrt(count @ influence**2 / n), LEAST_SIGMA
        )
        if (
            loss
            <= (1 + TOLERANCE) * 2 * (count @ (influence * abs_resid)) / scale
            + TOLERANCE_PER_POINT * n
        ):
            return float(slope), float(intercept), float(sigma)
    return None


def _run_distributed_iteration(
    points_df: DataFrame, fits_df: DataFrame, keys: list[str], epsilon: float
) -> DataFrame:
    """Flag converged fits as `_settled` and update the rest, in one pass over the points.

    The dual bound needs the weights that produced each fit, so `_last` holds the previous fit.
    """
    threshold = f"({number(epsilon)} * sigma)"
    prev_abs_resid = "abs(_y - _last.intercept - _last.slope * _x)"
    joined_df = derive(
        points_df.join(fits_df, keys),
        _dx="_x - _centre",
        _r="_y - intercept - slope * _x",
    )
    weighted_df = derive(
        joined_df,
        _w=f"_count / greatest(abs(_r) / {threshold}, 1)",
        _clipped=f"least(abs(_r), {threshold})",
        _pull=f"abs(_r) / greatest({prev_abs_resid} / ({number(epsilon)} * _last.sigma), 1)",
    )
    stats_df = summarise(
        weighted_df,
        [*keys, "slope", "intercept", "sigma", "_centre"],
        _mx="sum(_w * _dx) / sum(_w)",
        _mr="sum(_w * _r) / sum(_w)",
        _mxx="sum(_w * _dx * _dx) / sum(_w)",
        _mxr="sum(_w * _dx * _r) / sum(_w)",
        _scale="sqrt(sum(_count * _clipped * _clipped) / sum(_count))",
        _loss="sum(_count * (sigma + _clipped * (2 * abs(_r) - _clipped) / sigma))",
        _bound=f"""2 * sum(_count * _pull * abs(_r)) / greatest(max(_pull) / {number(epsilon)},
            sqrt(sum(_count * _pull * _pull) / sum(_count)), {number(LEAST_SIGMA)})""",
        _slack=f"{number(TOLERANCE_PER_POINT)} * sum(_count)",
        _refitted="count(_last) > 0",
    )
    convergence_df = derive(
        stats_df,
        _tilt="coalesce(try_divide(_mxr - _mx * _mr, _mxx - _mx * _mx), 0)",
        _settled=f"_refitted AND _loss <= {number(1 + TOLERANCE)} * _bound + _slack",
    )
    updated_df = derive(
        convergence_df,
        slope="if(_settled, slope, slope + _tilt)",
        intercept="if(_settled, intercept, intercept + _mr - _tilt * (_centre + _mx))",
        sigma=f"if(_settled, sigma, greatest(_scale, {number(LEAST_SIGMA)}))",
        _last=f"struct({', '.join(_LINE)})",
    )
    return updated_df.select(fits_df.columns)


def _fit_shards(sharded_df: DataFrame, keys: list[str], epsilon: float) -> DataFrame:
    """Fit each `_shard` and average the fits per group. Single-shard results are final."""
    shard_keys = [*keys, "_shard"]
    fit_columns = (*_LINE, "_centre")

    def fit_shard(pdf: pd.DataFrame) -> pd.DataFrame:
        x, y, count = pdf.sort_values(["_x", "_y"])[["_x", "_y", "_count"]].to_numpy().T
        params = fit_points(x, y, count, epsilon) or (np.nan,) * len(_LINE)
        return (
            pdf[shard_keys]
            .head(1)
            .assign(**dict(zip(fit_columns, (*params, x.mean()))))
        )

    schema = project(
        sharded_df, *shard_keys, **dict.fromkeys(fit_columns, "double(NULL)")
    ).schema
    shards = sharded_df.repartition(task_count(sharded_df), *shard_keys).groupBy(
        *shard_keys
    )
    means = {name: f"avg({name})" for name in fit_columns}
    is_final = "count(1) = 1 OR count(slope) = 0"
    return summarise(
        shards.applyInPandas(fit_shard, schema), keys, **means, _settled=is_final
    )


def _iterate_until_converged(
    points_df: DataFrame, fits_df: DataFrame, keys: list[str], epsilon: float
) -> DataFrame:
    """Refine the fits over all their points, excluding converged fits from later iterations."""
    active_df = derive(fits_df, _last=f"if(false, struct({', '.join(_LINE)}), NULL)")
    iteration_paths = []
    for _ in range(MOST_STEPS):
        checkpoint = write_counted(
            _run_distributed_iteration(points_df, active_df, keys, epsilon),
            "NOT _settled",
        )
        active_df = broadcast_if_small(checkpoint).where("NOT _settled")
        iteration_paths.append(checkpoint.path)
        if not checkpoint.n_flagged:
            break
    converged_df = (
        fits_df.sparkSession.read.schema(checkpoint.rows.schema)
        .parquet(*iteration_paths)
        .where("_settled")
    )
    unconverged_df = checkpoint.rows.where("NOT _settled").select(*keys)
    return converged_df.drop("_last").unionByName(
        unconverged_df, allowMissingColumns=True
    )


def fit_huber_regression(
    df: DataFrame, keys: Sequence[str], x: str, y: str, epsilon: float = 1.5
) -> DataFrame:
    """Return the `slope`, `intercept` and `sigma` of a Huber regression of y on x for each group.

    Duplicate points are first aggregated into counts. A group with at most
    `spark.driftwing.fitPointsPerTask` distinct points is fitted in a single task. Larger groups
    are sharded by hash, and the mean of the shard fits provides a close initial estimate that is
    refined over all points until convergence. Fits that do not converge are null, so every
    non-null result is optimal within tolerance.
    """
    if epsilon <= 1:
        raise ValueError("The Huber fit needs an epsilon above 1")
    keys = list(keys)
    max_points = get_setting(df.sparkSession, "fitPointsPerTask")
    valid_df = project(df, *keys, _x=f"double({x})", _y=f"double({y})").dropna()
    points_df = summarise(valid_df, [*keys, "_x", "_y"], _count="double(count(1))")
    shard_counts_df = summarise(
        points_df, keys, _shards=f"ceil(count(1) / {max_points})"
    )
    large_groups = write_counted(shard_counts_df.where("_shards > 1"))
    shard_expr = "pmod(xxhash64(_x, _y), coalesce(_shards, 1))"
    sharded_df = derive(
        points_df.join(broadcast_if_small(large_groups), keys, "left"),
        _shard=shard_expr,
    )
    fits_df = _fit_shards(sharded_df, keys, epsilon)
    if large_groups.n_rows:
        fits_df = materialize(fits_df)
        multi_shard_df = materialize(sharded_df.where("_shards > 1"))
        refined_df = _iterate_until_converged(
            multi_shard_df, fits_df.where("NOT _settled"), keys, epsilon
        )
        fits_df = fits_df.where("_settled").unionByName(refined_df)
    return fits_df.select(*keys, *_LINE)
