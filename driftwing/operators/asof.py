"""As-of joins that match each probe to one row by position, without generating candidate pairs.

Probes and rows are sorted into the same blocked series, and each probe is matched to an adjacent
row. Probe positions are deduplicated first, so a million images with the same timestamp cost as
much as one. The matches are then joined back to the probes with an equi-join.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame

from driftwing.operators.columns import derive, project
from driftwing.operators.series import AT, Neighbours, Series, unpad, with_neighbours
from driftwing.workspace import materialize

_MATCH_NEIGHBOURS = Neighbours.of("_match")


def nearest(
    tie_breaker: Callable[[str, str], str] = lambda before, after: after
) -> str:
    """Return a rule matching the nearest row. The default `tie_breaker` picks the later row."""
    gap_before = f"{AT} - {_MATCH_NEIGHBOURS.before_at}"
    gap_after = f"{_MATCH_NEIGHBOURS.after_at} - {AT}"
    return (
        f"CASE WHEN {gap_before} = {gap_after} THEN {tie_breaker(_MATCH_NEIGHBOURS.before, _MATCH_NEIGHBOURS.after)}"
        f" WHEN {gap_before} < {gap_after} THEN {_MATCH_NEIGHBOURS.before}"
        f" ELSE coalesce({_MATCH_NEIGHBOURS.after}, {_MATCH_NEIGHBOURS.before}) END"
    )


def latest() -> str:
    """Return a rule matching the last row at or before the probe."""
    return f"if({_MATCH_NEIGHBOURS.after_at} = {AT}, {_MATCH_NEIGHBOURS.after}, {_MATCH_NEIGHBOURS.before})"


def match_positions(
    probes: DataFrame, rows: DataFrame, series: Series, on: str, rule: str
) -> DataFrame:
    """Add the matching row's value columns to each probe, or nulls if there is no match.

    Both inputs must contain the series keys and the `on` column, from which the axis is computed.
    Within a series, `on` must be non-null and unique. If probes can share a position, add a numeric
    tie-breaker to the series or use `join_asof`.
    """
    join_keys = (*series.keys, on)
    value_columns = [name for name in rows.columns if name not in join_keys]
    candidates = project(rows, *join_keys, _match=f"struct({', '.join(value_columns)})")
    combined = probes.unionByName(candidates, allowMissingColumns=True)
    probe_neighbours = with_neighbours(combined, series, ["_match"]).where(
        "_match IS NULL"
    )
    return unpad(derive(probe_neighbours, _match=rule)).select(
        *probes.columns, "_match.*"
    )


def join_asof(
    probes: DataFrame, rows: DataFrame, series: Series, on: str, rule: str
) -> DataFrame:
    """Apply `match_positions`, allowing duplicate and null probe positions. Nulls never match."""
    join_keys = [*series.keys, on]
    positions = materialize(
        probes.select(*join_keys).where(f"{on} IS NOT NULL").distinct()
    )
    return probes.join(
        match_positions(positions, rows, series, on, rule), join_keys, "left"
    )
