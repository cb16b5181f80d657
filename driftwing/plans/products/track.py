"""Glider positions and longitude extents that handle date line crossings correctly."""

from pyspark.sql import DataFrame, SparkSession

from driftwing.operators.lookup import materialize_lookup
from driftwing.operators.tracks import covering_arcs, interpolate_track
from driftwing.plans.products.cleaning import (
    PRECEDENCE_COLUMNS,
    ROW_KEY,
    normalize_staged_rows,
    deduplicated_time_series,
)
from driftwing.sensors import SERIES_KEYS
from driftwing.sources.inputs import read_input
from driftwing.workspace import materialize


def track_with_extent(staged: DataFrame, great_circle: bool = False) -> DataFrame:
    """Interpolate each clean row's position and join the `covering_arcs` of its series' fixes."""
    rows = normalize_staged_rows(staged).select(
        *ROW_KEY, *PRECEDENCE_COLUMNS, "latitude", "longitude"
    )
    positions = interpolate_track(
        rows, deduplicated_time_series(rows), "latitude", "longitude", great_circle
    )
    track = materialize(positions.select(*ROW_KEY, "lat", "lon", "is_fix"))
    arcs = covering_arcs(track.where("is_fix"), SERIES_KEYS, "lon")
    return track.join(materialize_lookup(arcs), list(SERIES_KEYS), "left").drop(
        "is_fix"
    )


def dateline_track(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute sample positions and each track's longitude extent, handling date line crossings."""
    return track_with_extent(read_input(spark, data_dir, "sensor_rows"))


def great_circle_track(spark: SparkSession, data_dir: str) -> DataFrame:
    """Like `dateline_track`, with great-circle interpolation for long under-ice legs and polar waters."""
    return track_with_extent(
        read_input(spark, data_dir, "sensor_rows"), great_circle=True
    )
