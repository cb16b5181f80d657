"""Tests for splitting a series into profiles when the spans exceed the broadcast threshold."""

import re

from driftwing.plans.products import profiles, sql
from tests.odd_rows import span, staged
from tests.support import assert_same_table, recorded_plans, run_sql, write_tables


def test_span_join_range_partitions_series_only_once(strained, tmp_path):
    rows = [staged(60 * n, n, depth=n) for n in range(400)]
    spans = [span(start, start + 1500) for start in range(0, 24000, 1200)] + [
        span(-9e5, 9000)
    ]
    input_dir = write_tables(tmp_path, sensor_rows=rows, profile_spans=spans)
    with recorded_plans() as plans:
        profiles_df = profiles.profile_product(
            strained, input_dir, out_dir=str(tmp_path / "out")
        )
    assert_same_table(profiles_df.toArrow(), run_sql(sql.PROFILE_PRODUCT, input_dir))
    shuffles = [line for line in "\n".join(plans).splitlines() if "Exchange" in line]
    assert sum("rangepartitioning" in line for line in shuffles) == 1
    [write_plan] = [plan for plan in plans if "write_drafts" in plan]
    assert "SortMergeJoin" in write_plan and not re.search(
        "hashpartitioning.*_piece", write_plan
    )
