"""Tests for pipeline steps whose cost scales with the number of deployments, sensors or images."""

import re

import pyarrow as pa

from driftwing.operators.columns import project
from driftwing.plans.imagery.metadata import GLIDER_STATE_COLUMNS, match_to_series
from driftwing.sinks.tables import write_report
from tests.odd_rows import staged
from tests.support import physical_plan, read_stored_table, values


def timestamp_sql(seconds: str) -> str:
    return f"cast(timestamp_seconds({seconds}) AS TIMESTAMP_NTZ)"


def test_small_report_partitions_are_distributed_across_tasks(spark, tmp_path):
    df = spark.range(40).selectExpr("string(id) AS deployment", "id AS n")
    assert write_report(df, str(tmp_path), "odd", covered=df.select("deployment")) == 40
    task_ids = [
        file.name.split("-")[1] for file in tmp_path.glob("reports/odd/*/part-*")
    ]
    assert len(task_ids) == 40 and max(map(task_ids.count, task_ids)) <= 20
    report = read_stored_table(tmp_path / "reports/odd").sort_by("n").to_pylist()
    assert report == [{"deployment": str(n), "n": n} for n in range(40)]


def test_images_match_nearest_sample_without_rejoin_despite_timestamp_skew(strained):
    state_exprs = dict.fromkeys(GLIDER_STATE_COLUMNS.values(), "id * 1D") | {
        "data_mode": "'delayed'"
    }
    series_df = project(
        strained.range(3),
        deployment="'a'",
        sample_time=timestamp_sql("id * 40"),
        **state_exprs,
    )
    seconds_expr = "CASE WHEN id < 90 THEN id WHEN id < 490 THEN 40 END"
    images_df = project(
        strained.range(491),
        "id",
        file_path="string(id)",
        deployment="'a'",
        img_dt=timestamp_sql(seconds_expr),
    )
    matched_df = match_to_series(images_df, series_df)
    expected_depths = [*(min((n + 20) // 40, 2) for n in range(90)), *[1] * 400, None]
    assert values(matched_df, "id", "depth") == list(enumerate(expected_depths))
    assert not re.search(
        r"Join \[deployment#\d+, img_dt#|Join \[img_dt#", physical_plan(matched_df)
    )
    task_assignments = (
        matched_df.selectExpr("spark_partition_id() AS task", "depth")
        .toArrow()
        .to_pandas()
    )
    assert task_assignments.task.value_counts().max() < 400
