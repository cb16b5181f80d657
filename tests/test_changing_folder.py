"""Incremental runs over a changing raw directory must match a full run over its final state."""

import os
from pathlib import Path

import pytest

from driftwing.plans.run import raw_to_products_run
from driftwing.sources.folders import TOMBSTONE_TEXT
from driftwing.sources.inputs import RawFiles
from tests.odd_rows import DEFAULT_DEPLOYMENT, config_files, sensor_text
from tests.support import physical_plan, read_stored_contents, values, write_files

MOVED = "moved-20230110"
BROKEN = "broken-20230110"
CALM = "calm-20230110"
TRAJECTORY_ONLY = dict.fromkeys(
    ("full_trajectory", "profiles", "acoustics", "imagery"), False
)
COMPARED_OUTPUTS = (
    "POLAR",
    "HARBOR",
    "sensor_rows",
    "profile_spans",
    "reports/rejected",
)


def flight_text(segment: str, *lines: str) -> str:
    return sensor_text("m_present_time m_pitch", *lines, segment=segment)


def raw_folder(data_dir: Path, deployment: str = DEFAULT_DEPLOYMENT) -> Path:
    return data_dir / "segment_files" / deployment / "data/binary/rt"


def write_configs(data_dir: Path, deployment: str, **overrides: str) -> None:
    texts = {
        row["file_path"]: row["file_text"]
        for row in config_files(deployment, **overrides)
    }
    write_files(data_dir / "config_files", texts)


def read_outputs(folder: Path) -> dict:
    """Read all non-empty products, staged tables, quarantined input and merged files."""
    tables = {
        name: x
        for name, x in read_stored_contents(folder).items()
        if name.startswith(COMPARED_OUTPUTS)
    }
    texts = {
        str(file.relative_to(folder)): file.read_text()
        for file in folder.rglob("*.dat")
    }
    return tables | {
        name: text for name, text in texts.items() if text != TOMBSTONE_TEXT
    }


@pytest.fixture
def data(tmp_path) -> Path:
    """Write four synthetic deployments, including malformed lines and a truncated file."""
    for deployment in (DEFAULT_DEPLOYMENT, MOVED, BROKEN, CALM):
        write_configs(tmp_path, deployment)
        write_files(
            raw_folder(tmp_path, deployment),
            {"a.sbd": flight_text("a", "10 1", "20 NaN", "?")},
        )
    texts = {
        "gone.sbd": flight_text("gone", "25 100", "garbled"),
        "half.sbd": flight_text("half", "40 4", "50 5")[:-3],
        "twin1.sbd": flight_text("twin", "60 6"),
        "twin2.sbd": flight_text("twin", "60 -6"),
    }
    write_files(raw_folder(tmp_path), texts)
    return tmp_path


def modify_inputs(data_dir: Path) -> None:
    for name in ("gone.sbd", "twin2.sbd"):
        (raw_folder(data_dir) / name).unlink()
    science = sensor_text("sci_m_present_time sci_water_temp", "45 7")
    write_files(
        raw_folder(data_dir),
        {"half.sbd": flight_text("half", "40 4", "50 5"), "half.tbd": science},
    )
    write_configs(data_dir, MOVED, global_attributes="project: HARBOR")
    write_configs(data_dir, BROKEN, instruments="[")


def test_versions_use_metadata_only_and_files_are_filtered_before_reading(spark, data):
    raw_files = RawFiles.listed(spark, str(data))
    assert "Python" not in physical_plan(raw_files.versions())
    plan = physical_plan(raw_files.open(raw_files.versions().limit(1)))
    assert plan.rindex("Python") < plan.index("LeftSemi")
