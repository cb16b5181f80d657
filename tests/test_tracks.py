"""Tests for track interpolation across the antimeridian and over the pole."""

import numpy as np
import pytest

from driftwing.plans.products import sql, track
from tests.odd_rows import staged
from tests.support import assert_same_table, run_sql, values, write_tables


def make_leg(deployment: str, start: tuple, end: tuple, steps: int = 4) -> list[dict]:
    """Build evenly spaced sensor rows with a position fix on the first and last row."""
    rows = [staged(100 * i, deployment=deployment) for i in range(steps + 1)]
    for row, (latitude, longitude) in ((rows[0], start), (rows[-1], end)):
        row.update(latitude=latitude, longitude=longitude)
    return rows


def test_dateline_track_wraps_at_antimeridian_and_breaks_ties_eastward(spark, tmp_path):
    rows = make_leg("east", (0, 179), (0, -179)) + make_leg("west", (0, -179), (0, 179))
    rows += make_leg("half", (0, 90.1), (0, -89.9), 2) + make_leg(
        "lone", (0, 180), (91, 0), 1
    )
    track_df = track.dateline_track(spark, write_tables(tmp_path, sensor_rows=rows))
    assert [
        lon for *_, lon in values(track_df, "deployment", "sample_time", "lon")
    ] == [
        *(179, 179.5, -180, -179.5, -179),
        *(90.1, -179.9, -89.9),
        *(-180, None),
        *(-179, -179.5, -180, 179.5, 179),
    ]
    lon_extents = set(values(track_df, "lon_west", "lon_east", "lon_width"))
    assert lon_extents == {(179, -179, 2), (-89.9, 90.1, 180), (-180, -180, 0)}


def test_dateline_track_matches_reference_sql_for_global_tracks(strained, tmp_path):
    rng = np.random.default_rng(6)
    rows = [
        staged(
            7 * i,
            deployment=name,
            latitude=i % 3 * 50,
            longitude=360 * lon_idx / n_lons - 180,
        )
        for name, n_lons in (("even", 8), ("dense", 360_000))
        for i, lon_idx in enumerate(rng.integers(n_lons, size=1500).tolist())
    ]
    input_dir = write_tables(tmp_path, sensor_rows=rows)
    actual = track.dateline_track(strained, input_dir).toArrow()
    assert_same_table(actual, run_sql(sql.DATELINE_TRACK, input_dir))


def degrees_between(start: tuple, end: tuple) -> float:
    (y1, x1), (y2, x2) = np.radians([start, end])
    haversine = (
        np.sin((y2 - y1) / 2) ** 2
        + np.cos(y1) * np.cos(y2) * np.sin((x2 - x1) / 2) ** 2
    )
    return float(np.degrees(2 * np.arcsin(np.sqrt(haversine))))


def test_great_circle_track_interpolates_evenly_along_shortest_path(spark, tmp_path):
    legs = {
        "over the pole": ((80, 10), (80, -170)),
        "over the date line": ((-77, 165), (-60, -120)),
        "at rest": ((5, 5), (5, 5)),
        "to the far side": ((0, 0), (0, 180)),
    }
    rows = [
        row for name, endpoints in legs.items() for row in make_leg(name, *endpoints)
    ]
    track_df = track.great_circle_track(spark, write_tables(tmp_path, sensor_rows=rows))
    for i, (name, _, *point) in enumerate(
        values(track_df, "deployment", "sample_time", "lat", "lon")
    ):
        fractions = np.array([i % 5, 4 - i % 5]) / 4
        distances = [degrees_between(endpoint, point) for endpoint in legs[name]]
        assert distances == pytest.approx(
            fractions * degrees_between(*legs[name]), abs=1e-7
        )
