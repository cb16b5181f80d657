"""Tests for text file sinks, partitioned and upserted tables, and the shared working directory."""

from pathlib import Path

from pyspark import TaskContext
from driftwing.sinks.datasets import RANGE_PARTITION_ID, sort_range_partitions
from driftwing.sinks.tables import write_partitions
from driftwing.sinks.text_files import TextFile, write_text_files, write_whole_files
from driftwing.sources.tables import is_complete, read_partitions
from driftwing.workspace import held, materialize, qualify_path
from tests.support import recorded_plans, read_stored_table, values


def test_file_spanning_multiple_tasks_is_complete_and_ordered(strained, tmp_path):
    strained.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "70")
    df = strained.range(1000).selectExpr(
        "if(id % 10 = 0, 'cold', 'hot') AS name", "-id AS n"
    )
    specs = (
        TextFile("{name}.txt", "string(n)", "top\n{n_lines}"),
        TextFile("x/{name}", "'ü'"),
    )
    for _ in range(2):
        written_df = write_text_files(
            df, qualify_path(strained, tmp_path), ["name"], ["n"], *specs
        )
    hot_key_lines = [str(n) for n in range(-999, 0) if n % 10]
    assert (tmp_path / "hot.txt").read_text().split("\n") == [
        "top",
        "900",
        *hot_key_lines,
        "",
    ]
    assert (tmp_path / "x/cold").read_text() == "ü\n" * 100
    assert len([path for path in tmp_path.rglob("*") if path.is_file()]) == 4
    assert values(written_df.where("kind = 0"), "name", "n_lines") == [
        ("cold", 100),
        ("hot", 900),
    ]


def test_sorted_range_partitions_are_written_in_order_without_reshuffling(
    strained, tmp_path
):
    df = strained.range(6000).selectExpr(
        "if(id % 50 = 0, 'b', 'a') name", "id * 7919 % 6007 n"
    )
    sorted_df = sort_range_partitions(
        df.repartitionByRange(3, "name", "n"), "name", "n"
    )
    sorted_df.write.option("parquet.block.size", 2048).parquet(
        path := str(tmp_path / "pieces")
    )
    strained.conf.set("spark.sql.files.maxPartitionBytes", 6000)
    split_df = strained.read.parquet(path)
    assert split_df.selectExpr("spark_partition_id()").distinct().count() > 3
    regions_df = strained.sql("SELECT 'a' AS name, 'north' AS region")
    spec = TextFile("{region}/{name}.txt", "string(n)")
    root = qualify_path(strained, tmp_path)
    with recorded_plans() as plans:
        write_text_files(
            split_df, root, ["name"], [RANGE_PARTITION_ID, "n"], spec, homes=regions_df
        )
    assert plans and "rangepartitioning" not in "".join(plans)
    expected = sorted(n * 7919 % 6007 for n in range(6000) if n % 50)
    assert (tmp_path / "north/a.txt").read_text().split() == list(map(str, expected))
    assert not list(tmp_path.rglob("b.txt"))


def test_task_retry_after_partial_write_is_idempotent(strained, tmp_path):
    def fail_first_attempt(batches):
        for index, batch in enumerate(batches):
            if index == 3 and TaskContext.get().attemptNumber() == 0:
                raise ConnectionError("The executor is lost, as far as this test goes")
            yield batch

    strained.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "2")
    files_df = strained.range(0, 10, 1, 1).selectExpr("id", "string(id) AS file_text")
    flaky_df = files_df.mapInArrow(fail_first_attempt, files_df.schema)
    write_whole_files(flaky_df, qualify_path(strained, tmp_path), "{id}")
    assert {file.name: file.read_text() for file in tmp_path.glob("[!.]*")} == {
        str(n): str(n) for n in range(10)
    }


def test_path_values_are_escaped_to_prevent_traversal_and_hidden_files(spark, tmp_path):
    files_df = spark.sql("SELECT '..' AS folder, '../up' AS name, 'text' AS file_text")
    write_whole_files(
        files_df, qualify_path(spark, tmp_path / "out"), "{folder}/{name}"
    )
    assert (tmp_path / "out/%2E./%2E.%2Fup").read_text() == "text"


def test_partitions_are_overwritten_dynamically_and_preserve_key_type(spark, tmp_path):
    def write_and_read(*rows):
        df = spark.createDataFrame(rows, "key STRING, n INT")
        write_partitions(df, str(tmp_path / "table"), ["key"])
        return values(read_partitions(spark, str(tmp_path / "table")), "key", "n")

    assert not is_complete(spark, str(tmp_path / "table"))
    assert write_and_read() == []
    assert write_and_read(("007", 1), ("", 2)) == [("", 2), ("007", 1)]
    assert write_and_read(("007", 3)) == [("", 2), ("007", 3)]


def test_covered_partitions_are_overwritten_even_without_new_rows(spark, tmp_path):
    def write_and_read(rows: list, *covered_keys: str):
        df = spark.createDataFrame(rows, "key STRING, month STRING, n INT")
        keys_df = spark.createDataFrame([(key,) for key in covered_keys], "key STRING")
        write_partitions(df, str(path), ["key", "month"], covered=keys_df)
        return sorted(read_stored_table(path)["n"].to_pylist())

    path = tmp_path / "a table"
    special_key = "ü 5%/{x}"
    assert write_and_read(
        [
            (special_key, "jan", 1),
            (special_key, "feb", 2),
            ("", "jan", 3),
            ("b", "jan", 4),
        ]
    ) == [1, 2, 3, 4]
    assert write_and_read([(special_key, "feb", 5)], special_key, "") == [4, 5]


def test_intermediate_tables_are_stored_in_checkpoint_dir(spark):
    [materialized_file] = materialize(spark.range(1).coalesce(1)).inputFiles()
    assert spark.conf.get("spark.checkpoint.dir") in materialized_file
    with held(spark.range(1).coalesce(1)) as df:
        temp_file = Path(df.inputFiles()[0].removeprefix("file://"))
        assert temp_file.exists()
    assert not temp_file.exists()
