"""Tests for reading raw files, listings, bottle CSVs and YAML configuration."""

import pytest
from driftwing.session import task_count
from driftwing.sources import folders
from driftwing.sources.inputs import read_input
from driftwing.sources.tables import read_table
from tests.odd_rows import sensor_file
from tests.support import data_dir, values, write_files, write_tables


def test_raw_files_and_parquet_table_are_unioned(spark, tmp_path):
    input_dir = tmp_path / "data with space"
    write_tables(input_dir, dba_files=[sensor_file("packed.dat", "old")])
    write_files(
        input_dir / "dba_files",
        {
            "g 1-20230101/data/ascii/rt/50%.dat": "new",
            "g 1-20230101/notes.txt": "something else",
        },
    )
    files_df = read_input(spark, str(input_dir), "dba_files")
    assert values(files_df, "file_text", "file_path", "deployment", "data_mode") == [
        ("new", "g 1-20230101/data/ascii/rt/50%.dat", "g 1-20230101", "rt"),
        ("old", "edge-20230110/packed.dat", "edge-20230110", "rt"),
    ]


def test_images_are_listed_recursively(spark, tmp_path):
    prefix = "gliders/2023/g-20230101/glidercam/images"
    write_files(
        tmp_path / "image_files",
        {f"{prefix}/a.jpg": "1", f"{prefix}/Dir1/x/b.jpg": "22"},
    )
    images_df = read_input(spark, str(tmp_path), "image_files")
    assert values(images_df, "file_path", "deployment", "cam_type", "size_bytes") == [
        (f"{prefix}/Dir1/x/b.jpg", "g-20230101", "glidercam", 2),
        (f"{prefix}/a.jpg", "g-20230101", "glidercam", 1),
    ]


def test_reads_empty_hidden_and_nested_files_and_logs_misplaced_files(
    strained, tmp_path, caplog
):
    strained.conf.set("spark.driftwing.foldersPerTask", "2")
    prefix = "POLAR/2022-23/g-20230101/data/binary/rt"
    contents = {
        f"{prefix}/.rc": "1",
        f"{prefix}/_a.sbd": "2",
        f"{prefix}/e.sbd": "",
        f"{prefix}/old/b.sbd": "3",
    }
    write_files(tmp_path / "segment_files", {**contents, "g-20230101/lost.sbd": "4"})
    files_df = read_input(strained, str(tmp_path), "segment_files")
    assert values(files_df, "file_path", "file_text", "deployment", "data_mode") == [
        (path, text, "g-20230101", "rt") for path, text in contents.items()
    ]
    assert "1 files below" in caplog.text and "g-20230101/lost.sbd" in caplog.text


def test_image_paths_do_not_require_images_directory(spark, tmp_path):
    paths = ("2023/g-20230101/a.jpg", "g-20230101/shadowgraph/Dir1/b.jpg")
    write_files(tmp_path / "image_files", dict.fromkeys(paths, ""))
    images_df = read_input(spark, str(tmp_path), "image_files")
    assert values(images_df, "deployment", "cam_type") == [
        ("g-20230101", None),
        ("g-20230101", "shadowgraph"),
    ]


def test_directory_tree_is_read_as_object_listing(spark, tmp_path):
    write_files(tmp_path / "store_objects", {"dock/g/a.sbd": "abc", "dock/g/.rc": ""})
    (tmp_path / "store_objects/dock/h").mkdir()
    listing_df = read_input(spark, str(tmp_path), "store_objects")
    assert (
        listing_df.dtypes
        == read_table(spark, data_dir("sf0.001"), "store_objects").dtypes
    )
    assert values(listing_df, "object_name", "size_bytes") == [
        ("dock/g/.rc", 0),
        ("dock/g/a.sbd", 3),
        ("dock/h/", 0),
    ]


def test_flat_directory_is_listed_in_batches(tmp_path):
    write_files(
        tmp_path, dict.fromkeys(map(str, range(folders._LISTING_BATCH_SIZE + 1)), "")
    )
    batches = folders._walk_folders(f"file:{tmp_path}", [""], budget=0)
    assert list(filter(None, map(len, batches))) == [folders._LISTING_BATCH_SIZE, 1]


def test_shuffle_partitions_scale_with_input_size_unless_set_explicitly(spark):
    def read_and_get_shuffle_partitions() -> int:
        read_input(session, data_dir("sf0.01"), "sensor_rows")
        return int(session.conf.get("spark.sql.shuffle.partitions"))

    session = spark.newSession()
    session.conf.set("spark.driftwing.inputBytesPerPartition", "1000")
    session.conf.unset("spark.sql.shuffle.partitions")
    assert read_and_get_shuffle_partitions() > 400
    assert task_count(session.range(9)) <= session.sparkContext.defaultParallelism
    session.conf.set("spark.sql.shuffle.partitions", "3")
    assert read_and_get_shuffle_partitions() == 3


def test_missing_input_error_includes_input_name(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="dba_files"):
        read_input(spark, str(tmp_path), "dba_files")


def test_datasets_with_different_schemas_are_merged(spark, tmp_path):
    spark.sql("SELECT 1 AS n, 5 AS a").write.parquet(
        str(tmp_path / "profile_samples/one")
    )
    spark.sql("SELECT 2 AS n, 6 AS b").write.parquet(
        str(tmp_path / "profile_samples/two")
    )
    merged_df = read_input(spark, str(tmp_path), "profile_samples")
    assert values(merged_df, "n", "a", "b") == [(1, 5, None), (2, None, 6)]
