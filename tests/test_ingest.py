"""Tests for merging raw files and loading merged files."""

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from driftwing.plans.ingest import sql
from driftwing.plans.products.profiles import profile_product
from tests.support import (
    assert_same_table,
    run_sql,
    sql_job_params,
    values,
)


@pytest.mark.parametrize(("job", "statement"), sql_job_params(sql))
def test_result_matches_reference_sql(run, fleet, job, statement):
    assert_same_table(run(job).result, run_sql(statement, fleet))
