"""Tests for loading written profiles into the samples table."""

import pytest

from driftwing.plans.science.sections import profiles_to_sections


@pytest.mark.parametrize("job", [profiles_to_sections])
def test_profiles_are_loaded_into_samples_table_without_shuffle(run, job):
    [copy_plan] = [plan for plan in run(job).plans if "-delayed-profiles" in plan]
    assert "hashpartitioning" not in copy_plan
    profiles = (
        run(job).table(path) for path in run(job).folder.glob("products/*/*-profiles")
    )
    assert len(run(job).table("profile_samples.parquet")) == sum(map(len, profiles)) > 0
