"""Linear interpolation along a series."""

from collections.abc import Mapping, Sequence
from dataclasses import replace

from pyspark.sql import DataFrame

from driftwing.operators.columns import derive, project
from driftwing.operators.series import (
    AT,
    Neighbours,
    Series,
    with_window_neighbours,
    unpad,
    with_neighbours,
)


def _fill_expr(column: str, position: str, max_gap: float | None = None) -> str:
    neighbours = Neighbours.of(column)
    start = f"double({neighbours.before})"
    end = f"double({neighbours.after})"
    gap = f"({neighbours.after_at} - {neighbours.before_at})"
    elapsed = f"({position} - {neighbours.before_at})"
    interpolated = f"if({gap} = 0, {start}, {start} + ({end} - {start}) * try_divide({elapsed}, {gap}))"
    if max_gap is not None:
        interpolated = f"if({gap} <= {max_gap}, {interpolated}, NULL)"
    return f"coalesce(double({column}), {interpolated})"


def _value_at(column: str, position: str) -> str:
    """Return SQL for the known or interpolated value at a position between a probe's neighbours."""
    neighbours = Neighbours.of(column)
    return (
        f"CASE {position} WHEN {neighbours.before_at} THEN {neighbours.before}"
        f" WHEN {neighbours.after_at} THEN {neighbours.after} ELSE {_fill_expr(column, position)} END"
    )


def _fill_columns(
    rows: DataFrame, position: str, targets: Mapping[str, str], max_gap: float | None
) -> DataFrame:
    fill_exprs = {
        name: _fill_expr(source, position, max_gap) for name, source in targets.items()
    }
    helper_columns = (
        name for source in targets.values() for name in Neighbours.of(source)
    )
    return derive(rows, **fill_exprs).drop(*helper_columns)


def interpolate(
    rows: DataFrame,
    series: Series,
    targets: Mapping[str, str],
    max_gap: float | None = None,
    step: str | None = None,
    carried: Sequence[str] = (),
) -> DataFrame:
    """Add each target column as its source column cast to DOUBLE, with interior nulls filled.

    Nulls are linearly interpolated between the nearest non-null values on either side, at any
    distance. If both share a position, the earlier value is used. Nothing is extrapolated. If
    `max_gap` is set, in axis units, wider gaps are left null. A target may have the same name as
    its source.

    The same shuffle can also add a `step` column with the distance from the previous row, and
    forward-fill the `carried` columns.
    """
    sources = [*dict.fromkeys(targets.values()), *carried, *([step] if step else [])]
    if not sources:
        return rows
    padded = with_neighbours(
        derive(rows, **{step: "0F"}) if step else rows, series, sources
    )
    extra_exprs = {
        name: f"coalesce({name}, {Neighbours.of(name).before})" for name in carried
    }
    extra_exprs |= {step: f"{AT} - {Neighbours.of(step).before_at}"} if step else {}
    filled = _fill_columns(derive(padded, **extra_exprs), AT, targets, max_gap)
    return unpad(
        filled, *(helper for name in extra_exprs for helper in Neighbours.of(name))
    )


def interpolate_within(
    rows: DataFrame, window: str, position: str, targets: Mapping[str, str]
) -> DataFrame:
    """Interpolate along the `position` column using a regular window. Groups must be small."""
    return _fill_columns(
        with_window_neighbours(rows, f"OVER ({window})", position, targets.values()),
        position,
        targets,
        None,
    )


def interpolate_at_probes(
    probes: DataFrame, rows: DataFrame, series: Series, columns: Sequence[str]
) -> DataFrame:
    """Add the known or interpolated values of `columns` from `rows` at each probe's position."""
    combined = derive(probes, _probe="true").unionByName(rows, allowMissingColumns=True)
    probe_neighbours = with_neighbours(combined, series, columns).where("_probe")
    return project(
        probe_neighbours,
        *probes.columns,
        **{column: _value_at(column, AT) for column in columns},
    )


def interpolate_at_nearest_row(
    probes: DataFrame,
    rows: DataFrame,
    series: Series,
    targets: Mapping[str, str],
    position: str,
) -> DataFrame:
    """Add the nearest row's `position` and its interpolated `targets` to each probe.

    No row lies between a probe and its match, so they share neighbours and one sort serves both
    matching and interpolation. Ties go to the later row. The axis must be integer-valued, and
    probe positions must be unique within a series.
    """
    # Double the axis and give probes the odd positions so that they never tie with a row.
    axis = f"2 * ({series.axis}) - int(_row IS NULL)"
    doubled_series = replace(series, axis=axis, width=2 * series.width)
    combined = derive(rows, _row="0F").unionByName(probes, allowMissingColumns=True)
    padded = with_neighbours(
        combined, doubled_series, [*dict.fromkeys(targets.values()), "_row"]
    )
    neighbours = Neighbours.of("_row")
    earlier = neighbours.before_at
    later = f"coalesce({neighbours.after_at}, {neighbours.before_at})"
    nearest = f"if({AT} + 1 - {earlier} < {later} - {AT} - 1, {earlier}, {later})"
    matched = unpad(derive(padded.where("_row IS NULL"), _nearest=nearest))
    values = {name: _value_at(source, "_nearest") for name, source in targets.items()}
    return project(matched, *probes.columns, **{position: "_nearest DIV 2"}, **values)
