"""Tests for the main pipeline and the command-line interface."""

import json

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from driftwing.plans import run as main_run
from driftwing.plans import sql
from driftwing.plans.run import deployment_products_run
from driftwing.plans.science.calibration import save_calibrations
from driftwing.session import run_concurrently
from tests.odd_rows import DEFAULT_DEPLOYMENT, span, staged
from tests.support import (
    assert_same_table,
    run_sql,
    sql_job_params,
    read_stored_contents,
    read_stored_table,
    values,
    write_tables,
)

QUICK_RUN_OPTIONS = {"full_trajectory": False, "profiles": False, "imagery": False}


@pytest.mark.parametrize(("job", "statement"), sql_job_params(sql))
def test_result_matches_reference_sql(run, fleet, job, statement):
    assert_same_table(run(job).result, run_sql(statement, fleet))


@pytest.fixture
def small_fleet(tmp_path) -> str:
    return write_tables(
        tmp_path / "in",
        deployments=[
            {"deployment": name, "project": "POLAR"}
            for name in (DEFAULT_DEPLOYMENT, "b-20230110")
        ],
        sensor_rows=[
            staged(0, depth=1),
            staged(9, 2),
            staged(0, data_mode="rt"),
            staged(0, deployment="b-20230110"),
        ],
        profile_spans=[span(0, 9)],
        sensor_defs=[],
    )


def test_products_are_written_only_for_accepted_deployments(run):
    job_run = run(deployment_products_run)
    folders = {
        row["deployment"]: row["folder"]
        for row in job_run.result.to_pylist()
        if row["trajectory_rows"]
    }
    deployment_dir = job_run.folder / folders[DEFAULT_DEPLOYMENT]
    names = (
        "acoustics",
        "imagery",
        "profiles",
        "profile-index",
        "trajectory",
        "trajectory-full",
    )
    assert {path.name for path in deployment_dir.glob("*-delayed-*")} == {
        f"{DEFAULT_DEPLOYMENT}-delayed-{x}" for x in names
    }
    assert not list(deployment_dir.glob("*-Delayed-*"))
    assert len(list(job_run.folder.glob("[A-Z]*/*/*"))) == len(folders)


def test_rerun_with_less_input_matches_fresh_run_and_preserves_other_deployments(
    spark, tmp_path
):
    def run_pipeline(out_name: str, rows: list, spans: list, images: list) -> dict:
        input_dir = write_tables(
            tmp_path / f"in-{out_name}-{len(rows)}",
            deployments=[
                {"deployment": name, "project": "POLAR"}
                for name in (DEFAULT_DEPLOYMENT, other_deployment)
            ],
            sensor_defs=[],
            sensor_rows=rows,
            profile_spans=spans,
            image_files=[
                {"file_path": name, "deployment": DEFAULT_DEPLOYMENT} for name in images
            ],
        )
        deployment_products_run(spark, input_dir, out_dir=str(tmp_path / out_name))
        return read_stored_contents(tmp_path / out_name)

    other_deployment = "b-20230110"
    subset_rows = [staged(0, depth=1), staged(None, data_mode="rt")]
    all_rows = [
        *subset_rows,
        staged(9, 2, m_roll=1),
        staged(0, 2, data_mode="rt"),
        staged(0, deployment=other_deployment),
    ]
    initial_output, fresh_output = run_concurrently(
        spark,
        lambda: run_pipeline(
            "again", all_rows, [span(0, 9)] * 2, ["a 20230110-000001.jpg"]
        ),
        lambda: run_pipeline("fresh", subset_rows, [], []),
    )
    preserved = {
        name: rows for name, rows in initial_output.items() if other_deployment in name
    }
    assert (
        preserved
        and run_pipeline("again", subset_rows, [], []) == fresh_output | preserved
    )


def test_products_from_raw_files_include_deployment_config(run):
    job_run = run(main_run.raw_to_products_run)
    prefix = f"POLAR/2022-23/{DEFAULT_DEPLOYMENT}/{DEFAULT_DEPLOYMENT}-rt"
    common_schema, full_schema = (
        job_run.table(f"{prefix}-trajectory{x}").schema for x in ("", "-full")
    )
    description = json.loads(common_schema.metadata[b"description"])
    assert (
        common_schema.field("m_depth").metadata == {b"units": b"m"}
        and full_schema.field("z").type == "float"
    )
    assert (
        description["platform"]["hull"] == "0055"
        and description["global_attributes"]["title"] == "Own"
    )
    assert description["global_attributes"]["time_coverage_start"].endswith("Z")
    assert description["instruments"][0]["attrs"] == {"serial_number": "0733"}
    assert job_run.table("sensor_rows.parquet")["arrived_at"].null_count == 0
    assert job_run.report("rejected_raw_input") and list(job_run.folder.rglob("*.dat"))


def test_reruns_complete_and_extend_interrupted_run(
    spark, small_fleet, tmp_path, monkeypatch
):
    def interrupt(*_):
        raise InterruptedError

    out_dir = tmp_path / "out"
    options = {
        "out_dir": str(out_dir),
        "deployments": [DEFAULT_DEPLOYMENT],
        "data_mode": "delayed",
        **QUICK_RUN_OPTIONS,
    }
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(main_run, "write_acoustics", interrupt)
        deployment_products_run(spark, small_fleet, **options)
    assert (
        list(out_dir.rglob("*-trajectory")) and not (out_dir / "run_summary").exists()
    )
    [summary] = deployment_products_run(spark, small_fleet, **options).collect()
    assert tuple(summary) == (
        DEFAULT_DEPLOYMENT,
        "delayed",
        "done",
        f"POLAR/2022-23/{DEFAULT_DEPLOYMENT}",
        2,
        0,
        0,
        4,
        0,
    )
    assert len(list(out_dir.glob("POLAR/*/*/*"))) == 2
    options.update(data_mode="rt", acoustics=False)
    [summary] = deployment_products_run(spark, small_fleet, **options).collect()
    assert (summary.data_mode, summary.trajectory_rows) == ("rt", 1)
    assert len(list(out_dir.glob("POLAR/*/*/*"))) == 3


def test_save_calibrations_preserves_other_deployments(spark, tmp_path):
    for name in "ab":
        fit_df = spark.sql(
            f"SELECT '{name}' deployment, 9L n_pairs, 1D slope, 0D intercept, 1D sigma"
        )
        save_calibrations(fit_df, fit_df.select("deployment"), str(tmp_path))
    assert sorted(
        read_stored_table(tmp_path / "calibrations")["deployment"].to_pylist()
    ) == ["a", "b"]


def test_unknown_data_mode_is_rejected_before_any_write(spark, small_fleet, tmp_path):
    with pytest.raises(ValueError, match="delayed, rt"):
        deployment_products_run(
            spark, small_fleet, out_dir=str(tmp_path / "out"), data_mode="RT"
        )
    assert not (tmp_path / "out").exists()
