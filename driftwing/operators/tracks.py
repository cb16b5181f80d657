"""Geographic track operations that handle antimeridian crossings.

Longitudes are compared as integer nanodegrees, so 180-degree differences and equal gaps are
detected exactly and their tie-breaking rules apply reliably.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from driftwing.functions.position import (
    FULL_TURN,
    from_nanodegrees,
    great_circle_weights,
    longitude_difference,
    to_nanodegrees,
    unit_vector,
    wrap_longitude,
)
from driftwing.operators.columns import derive, project, summarise
from driftwing.operators.series import (
    AT,
    Neighbours,
    Series,
    unpad,
    with_neighbours,
    with_previous,
)
from driftwing.workspace import materialize

_LAT = Neighbours.of("_lat")
_LON = Neighbours.of("_lon")


def _interpolate_great_circle(df: DataFrame) -> DataFrame:
    """Replace `_between` with the position interpolated along the great circle.

    Identical and antipodal fixes have no unique great circle, so their `_between` is unchanged.
    """
    start = unit_vector(_LAT.before, _LON.before)
    end = unit_vector(_LAT.after, _LON.after)
    endpoints_df = derive(df, _start=start, _end=end)
    weighted_df = derive(
        endpoints_df, _weights=great_circle_weights("_start", "_end", "_share")
    )
    x, y, z = (
        f"(_weights[0] * _start[{axis}] + _weights[1] * _end[{axis}])"
        for axis in range(3)
    )
    point = f"array(degrees(atan2({z}, hypot({x}, {y}))), degrees(atan2({y}, {x})))"
    interpolated_df = derive(
        weighted_df, _between=f"if(_weights IS NULL, _between, {point})"
    )
    return interpolated_df.drop("_start", "_end", "_weights")


def interpolate_track(
    df: DataFrame,
    series: Series,
    latitude: str,
    longitude: str,
    great_circle: bool = False,
) -> DataFrame:
    """Add `lat`, `lon` and `is_fix`, interpolating between adjacent fixes for rows without one.

    A valid fix has a latitude in [-90, 90] and a longitude in [-180, 180]. Both are interpolated
    linearly, with longitude taking the shorter direction (eastward at exactly 180 degrees). With
    `great_circle`, positions are interpolated along the great circle instead, which differs on
    long legs and near the poles. Nothing is extrapolated, and `lon` is normalised with
    `wrap_longitude`.
    """
    is_fix = f"coalesce(abs({latitude}) <= 90 AND abs({longitude}) <= 180, false)"
    fixes_df = derive(
        df,
        is_fix=is_fix,
        _lat=f"if({is_fix}, double({latitude}), NULL)",
        _lon=wrap_longitude(f"if({is_fix}, double({longitude}), NULL)"),
    )
    fraction = (
        f"try_divide({AT} - {_LAT.before_at}, {_LAT.after_at} - {_LAT.before_at})"
    )
    lat_expr = f"{_LAT.before} + ({_LAT.after} - {_LAT.before}) * _share"
    lon_expr = (
        f"{_LON.before} + {longitude_difference(_LON.before, _LON.after)} * _share"
    )
    neighbours_df = derive(
        with_neighbours(fixes_df, series, ["_lat", "_lon"]), _share=fraction
    )
    interpolated_df = derive(neighbours_df, _between=f"array({lat_expr}, {lon_expr})")
    track_df = derive(
        _interpolate_great_circle(interpolated_df) if great_circle else interpolated_df,
        lat="coalesce(_lat, _between[0])",
        lon=f"coalesce(_lon, {wrap_longitude('_between[1]')})",
    )
    return unpad(track_df, "_lat", "_lon", "_share", "_between", *_LAT, *_LON)


def covering_arcs(df: DataFrame, keys: Sequence[str], longitude: str) -> DataFrame:
    """Return the shortest eastward arc that covers all non-null longitudes in each `keys` group.

    The arc spans `lon_width` degrees from `lon_west` to `lon_east`, with ties broken by the lowest
    `lon_west`. It is the complement of the widest gap between adjacent longitudes. Gaps are
    computed in one-degree blocks to avoid sending all of a track's longitudes to a single task.
    """
    longitudes_df = project(df, *keys, place=to_nanodegrees(longitude)).dropna(
        subset="place"
    )
    series = Series(tuple(keys), "place", FULL_TURN // 360)
    lagged_df = with_previous(
        materialize(longitudes_df.distinct()), series, "place", "previous"
    )
    inner_gap = "struct(previous - place AS less_gap, place AS west, previous AS east)"
    neg_wrap_width = f"max(place) - min(place) - {FULL_TURN}"
    wrap_gap = (
        f"struct({neg_wrap_width} AS less_gap, min(place) AS west, max(place) AS east)"
    )
    arcs_df = summarise(
        lagged_df,
        keys,
        arc=f"least(min(if(previous IS NULL, NULL, {inner_gap})), {wrap_gap})",
    )
    return project(
        arcs_df,
        *keys,
        lon_west=from_nanodegrees("arc.west"),
        lon_east=from_nanodegrees("arc.east"),
        lon_width=from_nanodegrees(f"({FULL_TURN} + arc.less_gap)"),
    )
