"""Tests for image metadata, name lists, random sampling and camera settings."""

import csv

import pyarrow.compute as pc
import pytest

from driftwing.plans.imagery import metadata, names, settings, sql
from tests.odd_rows import DEFAULT_DEPLOYMENT
from tests.support import assert_same_table, run_sql, sql_job_params, values


@pytest.mark.parametrize(("job", "statement"), sql_job_params(sql))
def test_result_matches_reference_sql(run, fleet, job, statement):
    assert_same_table(run(job).result, run_sql(statement, fleet))


def test_metadata_file_is_sorted_by_time(run):
    rows = list(
        csv.DictReader(
            run(metadata.image_metadata).lines(
                f"{DEFAULT_DEPLOYMENT}-imagery-metadata.csv"
            )
        )
    )
    assert [
        (row["img_file"], row["glider_dt"], row["diff_dt_seconds"]) for row in rows
    ] == [
        ('ü,20230110-000009".jpg', "2023-01-10 00:00:10", "-1.0"),
        *[("é 20230110-000015-1.jpg", "2023-01-10 00:00:20", "-5.0")] * 2,
    ]
    assert (rows[0]["longitude"], rows[1]["longitude"]) == ("", "179.0")


def test_rejected_deployments_and_inconsistent_name_lengths_are_reported(run):
    strict_run = run(metadata.image_metadata)
    reasons = {
        row["deployment"]: row["reason"] for row in strict_run.report("refused_imagery")
    }
    assert (reasons["bad-20230110"], reasons["spaceless-20230110"]) == (
        "bad_name",
        "no_space",
    )
    assert DEFAULT_DEPLOYMENT in {
        row["deployment"] for row in strict_run.report("uneven_name_lengths")
    }


def test_unmatched_images_are_reported(run):
    lenient_run = run(metadata.image_metadata_lenient)
    unmatched = lenient_run.result.filter(pc.field("status") != "ok")
    expected = unmatched.select(["file_path", "deployment", "status"])
    actual = lenient_run.table("reports/unmatched_images")
    assert_same_table(actual, expected.rename_columns({"status": "reason"}))


def test_name_lists_retain_and_report_duplicates(run):
    job_run = run(names.image_name_lists)
    with open(
        job_run.folder
        / f"POLAR/2022-23/{DEFAULT_DEPLOYMENT}/sensors/glidercam/images.csv"
    ) as file:
        image_names = [row["img_file"] for row in csv.DictReader(file)]
    assert image_names == ["é 20230110-000015-1.jpg"] * 2 + ['ü,20230110-000009".jpg']
    assert image_names[0] in {
        row["img_file"] for row in job_run.report("repeated_names")
    }
    assert {row["reason"] for row in job_run.report("refused_lists")} == {
        "invalid_deployment",
        "unknown_camera",
    }


@pytest.mark.parametrize("job", [names.image_random_folders])
def test_each_large_deployment_is_sampled_into_three_sorted_folders(run, fleet, job):
    job_run = run(job)
    candidates = run_sql(
        "FROM image_files WHERE contains(file_path, '.jpg')", fleet
    ).to_pandas()
    image_counts = candidates.deployment.value_counts()
    sampled = job_run.result.to_pandas()
    assert set(sampled.folder_name) == {
        f"train-0{n}-{name}"
        for name in image_counts.index[image_counts >= 600]
        for n in (1, 2, 3)
    }
    reported = {row["deployment"] for row in job_run.report("too_few_images")}
    assert reported == set(image_counts.index[image_counts < 600])
    assert sampled.file_path.is_unique and len(sampled.merge(candidates)) == len(
        sampled
    )
    for name, folder_rows in sampled.sort_values("file_path").groupby("folder_name"):
        assert folder_rows.position.tolist() == list(range(1, 201))
        assert job_run.lines(f"{name}.txt") == folder_rows.file_path.tolist()


def test_sampling_is_uniform_and_depends_only_on_seed(spark):
    def sample_images(files_df, seed: int) -> list:
        return values(
            names.sample_into_folders(files_df, seed, 400, 2, "x"),
            "folder_name",
            "file_path",
        )

    files_df = spark.range(4000).selectExpr(
        "'g' AS deployment", "lpad(id, 4, '0') AS file_path"
    )
    sampled = sample_images(files_df, 1)
    assert (
        sampled
        == sample_images(files_df.repartition(3), 1)
        != sample_images(files_df, 2)
    )
    for folder in ("x-01-g", "x-02-g"):
        for quartile in "0123":
            assert (
                70
                <= sum(name == folder and path[0] == quartile for name, path in sampled)
                <= 130
            )


@pytest.mark.parametrize(
    ("job", "name", "number"),
    [
        (settings.camera_settings_timeline, "settings", "row_no"),
        (settings.camera_config_timeline, "config", "cfg_id"),
    ],
)
def test_timeline_files_match_returned_rows(run, job, name, number):
    job_run = run(job)
    expected = job_run.result.filter(
        pc.field("deployment") == DEFAULT_DEPLOYMENT
    ).drop_columns("deployment")
    with open(
        job_run.folder / f"timelines/{DEFAULT_DEPLOYMENT}-{name}-timeline.csv",
        newline="",
    ) as file:
        assert list(csv.DictReader(file)) == [
            {column: str(value) for column, value in row.items()}
            for row in expected.sort_by(number).to_pylist()
        ]


def test_invalid_configs_are_reported(run):
    rejected = run(settings.camera_config_timeline).report("refused_configs")
    reasons = {
        row["config_file"]: row["reason"]
        for row in rejected
        if row["deployment"] == DEFAULT_DEPLOYMENT
    }
    assert reasons == {
        "20230111_solocam.cfg": "value_count",
        "latest_solocam.cfg": "bad_name",
    }
