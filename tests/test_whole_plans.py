"""Scalability checks on the jobs' physical plans."""

import re

import pytest

from driftwing.jobs import JOBS
from driftwing.session import run_concurrently
from driftwing.workspace import materialize
from tests.support import physical_plan, recorded_plans

# Cartesian or nested loop joins, row-at-a-time Python UDFs, and single-partition shuffles of
# anything other than partial aggregates.
UNSCALABLE_PLAN_PATTERN = re.compile(
    r"CartesianProduct|BroadcastNestedLoopJoin|BatchEvalPython"
    r"|Exchange SinglePartition.*+\n(?!.*functions=\[partial_)"
)


@pytest.mark.parametrize("job", JOBS.values())
def test_job_plans_contain_no_unscalable_operators(run, job):
    assert (
        run(job).plans
        and UNSCALABLE_PLAN_PATTERN.findall("\n".join(run(job).plans)) == []
    )


@pytest.mark.parametrize(
    "planted",
    [
        "range(9) CROSS JOIN range(9) AS t(b)",
        "(SELECT rank() OVER (ORDER BY id) r FROM range(9))",
    ],
)
def test_detects_unscalable_operator_upstream_of_materialization(spark, planted):
    with recorded_plans() as plans:
        [materialized_df] = run_concurrently(
            spark, lambda: materialize(spark.sql(f"SELECT * FROM {planted}"))
        )
    assert UNSCALABLE_PLAN_PATTERN.search(
        "".join(plans)
    ) and not UNSCALABLE_PLAN_PATTERN.search(physical_plan(materialized_df))


@pytest.mark.parametrize(
    ("job", "columns"),
    [
        (JOBS["despike_median"], "deployment profile_id sample_time salinity"),
        (JOBS["cleaning_audit"], "deployment data_mode source_file sample_time"),
        (JOBS["folder_listing"], "object_name"),
    ],
)
def test_scans_prune_unused_columns(run, job, columns):
    schemas = " ".join(re.findall(r"ReadSchema: struct<(.*)>", run(job).plan))
    assert set(re.findall(r"(\w+):", schemas)) == set(columns.split())


def test_object_name_prefix_filter_is_pushed_down(run):
    assert "StringStartsWith(object_name,dock/)" in run(JOBS["extension_audit"]).plan


def test_two_chained_filters_on_two_variables_share_one_shuffle(run):
    assert run(JOBS["physics_cleaning"]).plan.count("REPARTITION") == 1


def test_rolling_filter_selects_block_boundary_rows_map_side(run):
    assert re.search("WindowGroupLimit.*Partial", run(JOBS["despike_median"]).plan)
