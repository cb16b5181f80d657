"""Tests for the deployment, sensor definition and object store jobs."""

import pyarrow.parquet as pq
import pytest

from driftwing.plans.fleet import filing, listings, sql
from tests.support import (
    assert_same_table,
    at,
    run_sql,
    sql_job_params,
    values,
    write_tables,
)


@pytest.mark.parametrize(("job", "statement"), sql_job_params(sql))
def test_result_matches_reference_sql(run, fleet, job, statement):
    assert_same_table(run(job).result, run_sql(statement, fleet))


def make_store_objects(**sizes: int) -> list[dict]:
    return [
        {"object_name": name, "size_bytes": size, "updated_at": at(size)}
        for name, size in sizes.items()
    ]


def test_listing_filters_by_prefix_delimiter_and_substring(spark):
    names = ("a/x.jpg", "a/b/y.jpg", "a/z.txt", "ab/x.jpg")
    listing_df = spark.createDataFrame([(name,) for name in names], ["object_name"])
    result_df = listings.objects_under(
        listing_df, "a/", children_only=True, containing=".jpg"
    )
    assert values(result_df, "object_name") == ["a/x.jpg"]


def test_sync_upserts_listing_and_is_idempotent(spark, tmp_path, caplog):
    deployments = [
        {"deployment": name, "project": "HARBOR"}
        for name in ("g-20230101", "h-20230101")
    ]
    sizes = {
        "dock/g-20230101/a.cac": 2,
        "dock/h-20230101/a.cac": 3,
        "dock/g-20230101/x.cam": 1,
    }
    sizes["deployments/cache/a.cac"] = 1

    def sync(listing: list[dict]) -> list[dict]:
        folder = write_tables(
            tmp_path / "in", deployments=deployments, store_objects=listing
        )
        filing.realtime_file_sync(spark, folder, out_dir=str(tmp_path / "out"))
        return (
            pq.read_table(tmp_path / "out/listing").sort_by("object_name").to_pylist()
        )

    written = sync(make_store_objects(**sizes))
    assert written == make_store_objects(
        **dict(sorted({**sizes, "deployments/cache/a.cac": 3}.items()))
    )
    assert "Unexpected extensions: 1" in caplog.text
    assert sync(make_store_objects(**sizes)) == written
    assert (
        sync([row for row in written if not row["object_name"].endswith(".cam")])
        == written
    )


def test_cache_lowercase_plan_is_empty_without_uppercase_extensions(spark, tmp_path):
    folder = write_tables(
        tmp_path, store_objects=make_store_objects(**{"deployments/cache/AB.cac": 1})
    )
    assert filing.cache_lowercase_plan(spark, folder).isEmpty()


def test_move_plan_applies_custom_rules(spark, tmp_path):
    names = ("p/a1", "p/b1", "p/a2", "p/c2", "p/a9", "q/a1")
    folder = write_tables(
        tmp_path, store_objects=make_store_objects(**dict.fromkeys(names, 1))
    )
    rules = {"containing": "", "excluding": "9", "replacements": {"a": "b", "b": "c"}}
    out_dir = tmp_path / "out"
    filing.object_move_plan(spark, folder, out_dir=str(out_dir), prefix="p/", **rules)
    assert pq.read_table(out_dir / "plan").to_pylist() == [
        {"old_name": "p/a1", "new_name": "p/c1", "status": "move"}
    ]
    rejected = values(
        spark.read.parquet(str(out_dir / "reports/refused_moves")), "old_name", "status"
    )
    assert rejected == [("p/a2", "exists"), ("p/b1", "clash"), ("p/c2", "exists")]
    counts = pq.read_table(out_dir / "reports/move_counts").to_pylist()
    assert counts == [{"n_matching": 5, "n_after_exclusion": 4}]
