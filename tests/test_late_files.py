"""Tests for the I/O cost of writing a new table and merging late-arriving rows into it."""

from pathlib import Path

from driftwing.plans.products import cleaning, late_files
from driftwing.sinks.tables import write_partitions
from driftwing.sources.tables import read_partitions, read_table
from tests.odd_rows import staged
from tests.support import recorded_plans, values, write_tables


def test_dynamic_partition_overwrite_is_used_only_for_existing_table(spark, tmp_path):
    def add_staging_flag(batches):
        for batch in batches:
            is_staged = any(Path(path).glob(".spark-staging-*"))
            yield batch.append_column("is_staged", [is_staged] * len(batch))

    path = str(tmp_path / "table")
    for expected in (False, True):
        df = spark.range(0, 1, 1, 1).mapInArrow(
            add_staging_flag, "id BIGINT, is_staged BOOLEAN"
        )
        write_partitions(df, path, ["id"])
        assert values(read_partitions(spark, path), "is_staged") == [expected]


def test_merge_reports_changes_without_rescanning_target_table(spark, tmp_path):
    def create_sensor_df(name: str, *rows: dict):
        input_dir = write_tables(tmp_path / name, sensor_rows=list(rows))
        return read_table(spark, input_dir, "sensor_rows")

    depths = {0: 0, 10: None, 20: 2, 40: 4}
    path = str(tmp_path / "clean")
    initial_df = create_sensor_df(
        "timely", *(staged(s, s, m_depth=depth) for s, depth in depths.items())
    )
    columns = cleaning.write_clean_table(
        cleaning.clean_series(initial_df), path
    ).columns
    late_df = create_sensor_df(
        "late",
        staged(0, source_file="0.dat", m_depth=9),
        staged(20, source_file="b.dat", m_depth=6),
        staged(30, source_file="b.dat"),
        staged(40, 40, m_depth=4),
    )
    with recorded_plans() as plans:
        changes_df = late_files.merge_late_rows(late_df, path)
    expected = [(3, "reinterpolated"), (5, "inserted"), (6, "replaced")]
    assert values(changes_df, "imdepth", "change_kind") == expected
    assert (
        f"{path}]" not in plans[-1] and read_partitions(spark, path).columns == columns
    )
