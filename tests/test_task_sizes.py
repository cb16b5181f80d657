"""Tests that the number of rows sorted per task stays bounded as a series grows."""

from dataclasses import replace

import pytest

from driftwing.operators.interpolate import interpolate
from driftwing.operators.series import by_time, cut_once
from tests.support import values


@pytest.mark.parametrize("in_order", [False, True])
def test_task_count_scales_with_rows_regardless_of_shuffle_partitions(
    strained, in_order
):
    strained.conf.set("spark.driftwing.taskRows", "100")
    time_expr = "cast(timestamp_seconds(id) AS TIMESTAMP_NTZ) AS time"
    df = strained.range(1601).selectExpr(
        "'k' AS key", time_expr, "if(id % 2 = 0, id * 1D, NULL) AS a"
    )
    series = replace(by_time(df, ["key"], "time"), in_order=in_order)
    with cut_once():
        for _ in range(2):
            filled_df = interpolate(df, series, {"a": "a"})
            actual = (
                filled_df.selectExpr("spark_partition_id() AS task", "a")
                .toArrow()
                .to_pandas()
            )
            assert actual.task.value_counts().max() <= 250
            assert values(filled_df, "a") == list(range(1601))
