"""Tests for merging rows with duplicate timestamps when there are too many for a lookup."""

import pytest

from driftwing.plans.products import cleaning, sql
from tests.odd_rows import staged
from tests.support import assert_same_table, run_sql, write_tables


@pytest.mark.parametrize("n_stuck", [0, 150])
def test_deduplication_bounds_partition_size_even_with_timestamp_skew(
    strained, tmp_path, n_stuck
):
    strained.conf.set("spark.driftwing.taskRows", "50")
    flight_rows = [staged(n, n, m_depth=n, depth=1) for n in range(400)]
    science_rows = [
        staged(n, n, source_file="b.dat", depth=2) for n in range(0, 400, 2)
    ]
    skewed_rows = [
        staged(7, 1000 + n, salinity=n if n < 99 else None) for n in range(n_stuck)
    ]
    input_dir = write_tables(
        tmp_path, sensor_rows=[*flight_rows, *science_rows, *science_rows, *skewed_rows]
    )
    deduped_df = cleaning.dedupe_coalesce(strained, input_dir)
    actual = deduped_df.selectExpr("*", "spark_partition_id() AS task").toArrow()
    assert actual["task"].to_pandas().value_counts().max() <= 50
    assert_same_table(
        actual.drop_columns("task"), run_sql(sql.DEDUPE_COALESCE, input_dir)
    )
