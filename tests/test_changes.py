"""Tests for the directory change stream and streaming ingestion of merged files."""

import os
from pathlib import Path

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from driftwing.sources.changes import ChangeReader, ChangeLog, record_listing
from driftwing.sources.folders import list_files
from driftwing.streaming import files
from tests.odd_rows import DEFAULT_DEPLOYMENT, sensor_text
from tests.support import read_stored_table, values, write_files

# These paths sort differently as full strings than they do component by component.
PATHS = ("a/b", "a-b", "a.b/c", "a/.hidden", "_x/é/y", "a0")


def make_reader(folder: Path, batch_files: int = 100) -> ChangeReader:
    limits = {
        "batchFiles": batch_files,
        "batchBytes": 10**6,
        "inputBytesPerPartition": 10**6,
    }
    paths = {"path": f"file:{folder}/in", "ledger": f"file:{folder}/ledger"}
    return ChangeReader({**limits, **paths, "cores": 3, "scanning": "true"})


def read_batch(reader: ChangeReader, start: dict, end: dict) -> list[dict]:
    batches = (
        batch
        for partition in reader.partitions(start, end)
        for batch in reader.read(partition)
    )
    return [row for batch in batches for row in batch.to_pylist()]


def sync_folder(folder: Path, versions: dict[str, tuple[int, int]]) -> None:
    for path in set(PATHS) - versions.keys():
        (folder / "in" / path).unlink(missing_ok=True)
    for path, (size, mtime) in versions.items():
        write_files(folder / "in", {path: "x" * size})
        os.utime(folder / "in" / path, ns=(0, 1000 * mtime))


@settings(deadline=None, max_examples=40)
@given(
    st.lists(
        st.dictionaries(st.sampled_from(PATHS), st.tuples(*[st.integers(0, 1)] * 2))
    )
)
def test_versions_are_emitted_exactly_once_and_replay_is_deterministic(
    tmp_path_factory, states
):
    folder = tmp_path_factory.mktemp("changes")
    seen_versions = {}
    batches = []
    offset = make_reader(folder).initialOffset()
    for state in states:
        sync_folder(folder, state)
        restarted_reader = make_reader(folder, batch_files=2)
        while (end := restarted_reader.latestOffset()) != offset:
            batches.append((offset, end, read_batch(restarted_reader, offset, end)))
            for path, *version, change in map(dict.values, batches[-1][2]):
                previous = seen_versions.pop(path, None)
                assert previous != tuple(version) and (change == "new") == (
                    previous is None
                )
                seen_versions |= {} if change == "withdrawn" else {path: tuple(version)}
            offset = end
        assert seen_versions == state
    for start, end, rows in batches:
        assert (
            0 < len(rows) <= 2 and read_batch(make_reader(folder), start, end) == rows
        )


def test_batch_spanning_two_scans_keeps_only_latest_versions(tmp_path):
    for size in (1, 2):
        sync_folder(tmp_path, {"a/b": (size, 0), "a0": (1, 0)})
        end = make_reader(tmp_path).latestOffset()
    rows = read_batch(make_reader(tmp_path), {"pages": 0}, end)
    assert [(row["file_path"], row["size_bytes"]) for row in rows] == [
        ("a0", 1),
        ("a/b", 2),
    ]


def test_interrupted_scan_commits_no_changes(tmp_path):
    def interrupted_scan():
        yield from ((f"ghost{i}", 1, 1) for i in range(5))
        raise InterruptedError

    with pytest.raises(InterruptedError):
        ChangeLog(f"file:{tmp_path}/ledger").record(interrupted_scan(), 1, 1)
    sync_folder(tmp_path, {"a0": (1, 0)})
    reader = make_reader(tmp_path)
    assert reader.latestOffset() == reader.latestOffset() == {"pages": 1}
    assert [
        row["file_path"] for row in read_batch(reader, {"pages": 0}, {"pages": 1})
    ] == ["a0"]


def test_distributed_and_reader_scans_share_change_log_state(strained, tmp_path):
    def scan(state: dict, distributed: bool) -> list[list[tuple]]:
        sync_folder(tmp_path, state)
        start_page = ChangeLog(log_path).state["pages"]
        if distributed:
            record_listing(list_files(strained, f"{tmp_path}/in"), log_path)
        while reader.latestOffset() != reader.latestOffset():
            pass
        pages = map(
            ChangeLog(log_path).page,
            range(start_page, ChangeLog(log_path).state["pages"]),
        )
        return [
            sorted((x["file_path"], x["change"]) for x in page.to_pylist())
            for page in pages
        ]

    strained.conf.set("spark.driftwing.batchFiles", "4")
    reader = make_reader(tmp_path)
    log_path = f"file:{tmp_path}/ledger"
    state = {path: (1, mtime) for mtime, path in enumerate(PATHS)}
    assert scan(state, True) == [
        sorted((x, "new") for x in xs) for xs in (PATHS[:4], PATHS[4:])
    ]
    assert scan(state | {"a0": (2, 5)}, False) == [[("a0", "changed")]]
    del state["a-b"]
    assert scan(state, True) == [[("a-b", "withdrawn"), ("a0", "changed")]]
    assert scan(state, True) == []


def test_ingest_handles_empty_hidden_appended_and_deleted_files_across_restarts(
    spark, tmp_path
):
    def ingest() -> list[tuple]:
        result_df = files.stream_dba_ingest(spark, str(tmp_path), out_dir=str(out_dir))
        rows = values(result_df, "file_path", "n_rows", "n_bad")
        return [(Path(path).name, *counts) for path, *counts in rows]

    out_dir = tmp_path / "out"
    input_dir = tmp_path / "dba_files" / DEFAULT_DEPLOYMENT / "data/ascii/rt"
    full_text = sensor_text("m_depth m_roll", "1 0", "2 0", "3 0")
    other_text = sensor_text("m_depth", "9")
    write_files(
        input_dir,
        {
            "a.dat": full_text[:-7],
            ".b.dat": other_text,
            "c.dat": "",
            "d.dat": other_text,
        },
    )
    write_files(tmp_path / "dba_files", {"lost.dat": other_text})
    assert ingest() == [
        (".b.dat", 1, 0),
        ("a.dat", 1, 1),
        ("c.dat", 0, 0),
        ("d.dat", 1, 0),
    ]
    write_files(input_dir, {"a.dat": full_text})
    (input_dir / "d.dat").unlink()
    assert ingest() == ingest() == [(".b.dat", 1, 0), ("a.dat", 3, 0), ("c.dat", 0, 0)]

    assert values(files.read_ingested(spark, str(out_dir), "staged"), "m_depth") == [
        1,
        2,
        3,
        9,
    ]
    reasons = values(files.read_ingested(spark, str(out_dir), "rejects"), "reason")
    assert reasons == ["misplaced_file", "unreadable_file"]
    assert (
        sorted(read_stored_table(out_dir / "files")["batch"].to_pylist())
        == [0] * 5 + [1] * 2
    )
    assert not list(out_dir.rglob("landing"))


def test_empty_directory_returns_no_rows(spark, tmp_path):
    (tmp_path / "dba_files").mkdir()
    assert files.stream_dba_ingest(spark, str(tmp_path)).isEmpty()
